"""Validate raw deliveries, either archived line by line in the ``dump_lines`` table or stored in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.fields import line_error
from fieldtally.operators.parsing import malformed_lines
from fieldtally.operators.stacking import union_with_label
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.deliveries import Delivery, expected_header_start, file_name
from fieldtally.sources.scratch import output_folder, write_parquet
from fieldtally.sources.tables import Source, open_tables

HEADER_LINE = 1


def _validate_lines(dump_lines: DataFrame) -> DataFrame:
    """Validate each data line of the four files, adding a ``fault`` column that is null for well-formed lines."""
    error_exprs = (
        F.when(
            F.expr(f"file_name = '{file_name(table)}' AND line_no != {HEADER_LINE}"),
            line_error(schema),
        )
        for table, schema in SNAPSHOT_TABLES.items()
    )
    return dump_lines.withColumn("fault", F.coalesce(*error_exprs))


def dump_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per dump, whether each expected file is present, has a valid header and has no malformed lines."""
    lines = open_tables(spark, source)["dump_lines"]
    headers = {
        file_name(table): expected_header_start(table) for table in SNAPSHOT_TABLES
    }
    expected_header = F.map_from_arrays(
        F.lit(list(headers)), F.lit(list(headers.values()))
    )[F.col("file_name")]
    is_data = F.col("line_no") != HEADER_LINE
    malformed_line_no = F.expr("if(fault IS NULL, NULL, line_no)")
    file_stats = (
        _validate_lines(lines)
        .groupBy("dump_id", "file_name")
        .agg(
            F.lit(True).alias("present"),
            F.bool_or(~is_data & F.col("line_text").startswith(expected_header)).alias(
                "header_ok"
            ),
            F.count_if(is_data).alias("data_lines"),
            F.count(malformed_line_no).alias("malformed_lines"),
            F.min(malformed_line_no).alias("first_malformed_line"),
        )
    )
    expected_files = (
        lines.select("dump_id")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(list(headers))))
    )
    return (
        expected_files.join(file_stats, ["dump_id", "file_name"], "left")
        .fillna(
            {
                "present": False,
                "header_ok": False,
                "data_lines": 0,
                "malformed_lines": 0,
            }
        )
        .withColumn("loadable", F.expr("header_ok AND malformed_lines = 0"))
    )


def dump_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every line that would abort an import, with the error reason and column, to a separate folder."""
    rejects = _validate_lines(open_tables(spark, source)["dump_lines"]).filter(
        "fault IS NOT NULL"
    )
    report = rejects.select("dump_id", "file_name", "line_no", "fault.*", "line_text")
    return write_parquet(report, output_folder(spark, output_dir))


def delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines in a folder of gzipped files, to diagnose why an import rejected it."""
    delivery = Delivery(spark, str(folder))
    rejects = {
        file_name(table): malformed_lines(delivery.data_lines(table), table)
        for table in SNAPSHOT_TABLES
    }
    return union_with_label(rejects, "file_name")
