"""Jobs that run each corpus operator on a full table from an input folder, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import (
    bpe,
    language,
    licenses,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
)
from fieldtally.llm.neighbour_graph import build_graph
from fieldtally.llm.neighbour_search import search_graph
from fieldtally.llm.token_files import read_token_files, write_token_files
from fieldtally.llm.tokenizing import tokenizer_path
from fieldtally.llm.training_sets import held_out, training_fold
from fieldtally.sources import files
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MIN_GOOD_SCORE = 0.3
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def train_rules(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality_rules.QualityRules:
    """Build the quality rules, training their line model on the ``labels`` table if it exists."""
    if not files.exists(spark, table_path(folder, "labels")):
        return quality_rules.QualityRules()
    return quality_rules.QualityRules(
        quality_rules.fit_line_model(
            docs, training_fold(read_table(spark, folder, "labels"))
        )
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix with weights 5, 2, 1."""
    mix = mixing.mix_allocation(read_table(spark, folder, "documents"))
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its boilerplate lines, and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.evaluate_documents(docs, train_rules(spark, docs, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.fit_quality_model(
        docs, training_fold(read_table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    scores = quality_classifier.score_documents(docs, model)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(
        read_table(spark, folder, "documents"),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )


def encode_with_digests(
    docs: DataFrame, tokenizer_file: str, with_ids: bool = False
) -> DataFrame:
    """Encode documents and return token counts and SHA-256 digests of the ids and decoded text, for validation."""
    extra_cols = ["ids"] if with_ids else []
    return bpe.encode_documents(
        docs, tokenizer_file, ["packed_ids", "decoded", *extra_cols]
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_cols,
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document declares, with the score and location of each match."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_graph(
        build_graph(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def deduplicated_lines(
    spark: SparkSession, folder: str, native: bool = True
) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removed line numbers."""
    result = line_dedup.dedup_lines(
        read_table(spark, folder, "documents"), native=native
    )
    return result.withColumn("n_removed", F.size("removed_lines"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(training_fold(docs))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_export(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    output_path = output_folder(spark, output_dir)
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        tokenizer_file,
        END_OF_DOCUMENT,
    )
    exported = read_token_files(spark, output_path, packed=True)
    return exported.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
