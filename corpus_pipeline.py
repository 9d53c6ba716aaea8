"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All but the last preserve the input columns and return an empty
DataFrame for empty input. See the operators in ``fieldtally.llm`` for how nulls, ties and duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import jobs, line_dedup, mixing, quality_rules, simhash
from fieldtally.llm.execution import store_step
from fieldtally.llm.tokenizing import tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return quality_rules.filter_by_quality(docs, jobs.train_rules(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``. Documents left with no words are dropped."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (four-word shingles, Hamming distance of at most four)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 5, 2, 1. A document appears up to three times and keeps its id."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return jobs.encode_with_digests(
        docs, tokenizer_path(jobs.WORD_TOKENIZER), with_ids=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to the shared directory and read back."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), name)
    return docs
