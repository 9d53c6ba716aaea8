"""Bucketed Parquet folders that Spark can join on the bucket key without a shuffle.

Spark supports bucketing only for catalog tables, so a folder is temporarily registered as an external table
while it is written or opened. Dropping that table leaves the files untouched.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.operators.sizing import estimated_bytes
from fieldtally.session import task_count
from fieldtally.sources import files

BUCKET_BYTES = 8 * 2**20

_COUNT_FILE = "_buckets"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"fieldtally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Write rows to a new folder in buckets sorted by all columns, deriving the bucket count from estimated size."""
    spark = rows.sparkSession
    num_buckets = min(
        max(math.ceil(estimated_bytes(rows) / BUCKET_BYTES), 1), task_count(spark)
    )
    writer = (
        rows.repartition(num_buckets, *keys).sortWithinPartitions(rows.columns).write
    )
    if num_buckets == 1:
        return writer.parquet(folder)
    with _temporary_table(spark) as table_name:
        bucketed_writer = writer.bucketBy(num_buckets, *keys).sortBy(*rows.columns)
        bucketed_writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, folder)
        )
    files.create_text(spark, f"{folder}/{_COUNT_FILE}", str(num_buckets))


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a Parquet folder, preserving its bucketing if present."""
    if not files.exists(spark, f"{folder}/{_COUNT_FILE}"):
        return spark.read.schema(schema).parquet(folder)
    num_buckets = int(files.read_text(spark, f"{folder}/{_COUNT_FILE}"))
    with _temporary_table(spark) as table_name:
        layout = f"USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION :folder"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {layout}",
            {"folder": files.qualify_path(spark, folder)},
        )
        return spark.table(table_name).toDF(*schema.names)
