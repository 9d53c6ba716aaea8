"""Top-k selection, running totals and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import number_at
from fieldtally.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in this many low bits, and the partition ID above.
_PARTITION_SHIFT = 33


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows, overall or per group, with a 1-based ``rank_no``.

    Each task applies the limit locally first, so a large group is never sorted in a single task.
    Spark does this automatically for small limits; for large ones it is done explicitly here.
    """

    def limit_per_group(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        return candidates.withColumn("rank_no", row_number).filter(
            F.col("rank_no") <= limit
        )

    if not per:
        return (
            df.orderBy(*order)
            .limit(max(limit, 0))
            .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
        )
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("split", F.spark_partition_id()), [*per, "split"]
        ).drop("split")
    return limit_per_group(df, per)


def count_desc_order(count: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order of ``count`` descending, then ``tiebreakers`` ascending with nulls last."""
    return [F.desc(count), *map(F.asc_nulls_last, tiebreakers)]


def running_total(counts: str, bucket: str, per: Sequence[str] = ()) -> Column:
    """Return the cumulative sum by ``bucket``. Assumes a short series, with one row per day or month."""
    return F.sum(counts).over(Window.partitionBy(*per).orderBy(bucket))


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``columns`` with a consecutive 0-based row index in the given order, and the total row count.

    Range partitions are sorted in parallel and materialized. Only the partition sizes are collected,
    to convert per-partition indexes into global ones.
    """
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)
    )
    materialized = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.expr(f"int(shiftright({name}, {_PARTITION_SHIFT}))")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    local_index = F.col(name).bitwiseAND(2**_PARTITION_SHIFT - 1)
    return (
        materialized.withColumn(name, number_at(partition_id, offsets) + local_index),
        offsets[-1],
    )


def with_previous_non_null(
    df: DataFrame,
    name: str,
    value: Column,
    position: Column,
    span: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` at an earlier integer ``position`` in the row's group.

    Positions must be unique within a group. They are split into buckets of width ``span`` that are processed
    in parallel, and only one value per bucket is carried forward to later buckets.
    """

    def lag_non_null(group_keys: list[str], order: Column | str) -> Column:
        window = (
            Window.partitionBy(*group_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(name, ignorenulls=True).over(window)

    keys = [*per, "stretch"]
    bucketed = df.withColumns({name: value, "stretch": F.floor(position / span)})
    last_values = bucketed.groupBy(*keys).agg(
        F.max_by(name, F.when(value.isNotNull(), position)).alias(name)
    )
    carryover = last_values.select(
        *keys, lag_non_null(list(per), "stretch").alias("carried")
    )
    filled = bucketed.join(carryover, keys).withColumn(
        name, F.coalesce(lag_non_null(keys, position), "carried")
    )
    return filled.drop("stretch", "carried")
