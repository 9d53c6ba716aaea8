"""Best-effort loading of the valid rows in deliveries.

An import is all-or-nothing. This is the permissive alternative, for running ad hoc queries on historical or
rejected deliveries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.parsing import finalize_table, parse_lines
from fieldtally.operators.stacking import union_by_name
from fieldtally.schemas import DUMP_LINES
from fieldtally.session import empty_table
from fieldtally.sources.deliveries import Delivery
from fieldtally.sources.scratch import output_folder, write_parquet


def load_table(
    spark: SparkSession,
    dump_dirs: Mapping[int, str],
    table: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Read a table's gzipped file from each dump directory and write typed Parquet partitioned by ``dump_id``.

    Malformed lines are dropped. Returns the written rows, including the ``dump_id`` column.
    """
    dump_dfs = [
        Delivery(spark, dump_dir)
        .data_lines(table)
        .withColumn("dump_id", F.lit(dump_id).cast("bigint"))
        for dump_id, dump_dir in dump_dirs.items()
    ]
    lines_df = union_by_name(dump_dfs) if dump_dfs else empty_table(spark, DUMP_LINES)
    parsed_df = finalize_table(
        parse_lines(lines_df, table, "dump_id"), table, per=("dump_id",)
    )
    return write_parquet(parsed_df, output_folder(spark, output_dir), "dump_id")
