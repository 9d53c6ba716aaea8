"""Read tables as file streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import INPUT_TABLES
from fieldtally.sources.scratch import short_lived_scratch
from fieldtally.sources.store import Draft, Store, Version
from fieldtally.sources.tables import table_path

LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    A micro-batch holds at most ``batch_bytes``, but always at least one file. With an ``interval`` such as
    '10 minutes', the query runs until stopped. Without one, it processes all available files and terminates,
    and the next call resumes from the checkpoint.
    """

    batch_bytes: int = 2**40
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_file_stream(
    spark: SparkSession, folder: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files in ``folder`` as a streaming DataFrame."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=trigger_config.batch_bytes, maxFileAge="100000d"
    )
    # The braces turn the path into a glob, which can match a single file as well as a directory.
    return reader.schema(INPUT_TABLES[table]).parquet(
        table_path(folder, f"{{{table}}}")
    )


def write_stream_to_store(
    store: Store,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_config: Pace,
) -> Version:
    """Commit the changes ``process_batch`` stages for each micro-batch; return the live version when the query ends.

    The batch id is committed atomically with its changes, making writes idempotent: if the job stops after the
    commit but before Spark checkpoints, the replayed batch is detected and skipped. Each store supports only
    one stream.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.draft() as draft, short_lived_scratch(store.spark):
            if batch_id > draft.notes.get(LAST_BATCH_KEY, -1):
                process_batch(draft, batch)
                draft.commit(**{LAST_BATCH_KEY: batch_id})
            else:
                # Force evaluation of the replayed batch, as Spark only updates its state store during execution.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{store.root}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.live()
