"""Holdout splitting and sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.execution import select_id_and_text

FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the evaluation holdout, which covers one fifth of ids. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def training_fold(df: DataFrame) -> DataFrame:
    """Return the rows that have a non-null id and are not held out."""
    return df.filter(F.col("doc_id").isNotNull() & ~held_out())


def verdicts(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good`` from rows with a ``quality`` of 0 or 1, dropping ids with conflicting labels."""
    typed = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(quality AS int) AS quality"
    )
    mean_quality = (
        typed.dropna()
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("mean"))
    )
    return mean_quality.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "mean = 1 AS good"
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``lot``, ``good`` and ``text`` for the ``max_documents`` labelled ids with the lowest hash (``lot``).

    If an id has several texts, keep the first in code point order.
    """
    sampled_labels = (
        labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    sample = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("lot", "good").agg(F.min("text").alias("text"))
