"""Spark execution helpers for corpus operators: size-limited Arrow batches and results that survive executor loss."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.sizing import ensure_parallelism
from fieldtally.sources.scratch import materialize
from fieldtally.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Processing a batch uses a few dozen times its size in memory, which must fit in a Python worker.
BATCH_BYTES = 2 * 2**20

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the session's Arrow batches at ``BATCH_BYTES``. Rows are never split."""
    ship_package(spark)
    if (
        not 0
        < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        <= BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over size-limited batches, releasing unused Arrow memory before the worker goes idle."""

    def process_partition(batches: Batches) -> Batches:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def store_step(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_DROP_SHUFFLES, previous_value)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to use all cores. Uses round-robin, since any column may be skewed."""
    return ensure_parallelism(rows, by_key=False)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
