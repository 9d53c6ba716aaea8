"""Size-based broadcast and repartitioning helpers. Sizes are Spark's file-based estimates and trigger no job."""

from pyspark.sql import DataFrame

from fieldtally.session import task_count

# Below this many bytes per core, an input has too few Parquet row groups to keep the cores busy.
_THIN_BYTES_PER_CORE = 8 * 2**20
# Minimum input size that justifies the overhead of a task.
_LEAST_BYTES_PER_TASK = 2**19


def estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``; negative if it may broadcast nothing."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame, growth: float = 1) -> bool:
    """Return whether the table is small enough to broadcast.

    The estimate ignores row fan-out from operations such as ``explode``, so callers that use them should pass
    the maximum fan-out factor as ``growth``.
    """
    return estimated_bytes(table) <= get_broadcast_threshold(table) / growth


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all tasks ahead of a compute-intensive step.

    The explicit partition count stops adaptive query execution from coalescing the small partitions.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(task_count(spark), spark.sparkContext.defaultParallelism), *keys
    )


def ensure_parallelism(rows: DataFrame, by_key: bool = True) -> DataFrame:
    """Repartition by first column or round-robin if few cores would read the table. Skip tiny and large tables."""
    size_bytes = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _LEAST_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= cores * _THIN_BYTES_PER_CORE:
        return rows
    return (
        rows.repartition(num_partitions, rows.columns[0])
        if by_key
        else rows.repartition(num_partitions)
    )
