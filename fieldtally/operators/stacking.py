"""Combine multiple DataFrames using unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Like :func:`union_by_name`, with each DataFrame's key in a leading column."""
    return union_by_name(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, in a single job and without a join."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )
