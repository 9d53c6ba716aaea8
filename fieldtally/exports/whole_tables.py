"""Export full tables in any supported format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from fieldtally.exports.darwin_core import export_darwin_core
from fieldtally.exports.maps import export_geojson, export_kml
from fieldtally.exports.requests import resolve_table
from fieldtally.functions.selections import is_located
from fieldtally.operators.request_filters import select_rows
from fieldtally.operators.sizing import ensure_parallelism
from fieldtally.operators.stacking import union_with_label
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.session import run_concurrently
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, open_tables

# Delimited formats support any table. The map and archive formats support only sightings.
DELIMITERS = {"csv": ",", "tsv": "\t"}
MAP_EXPORTS = {"geojson": export_geojson, "kml": export_kml}
SIGHTING_EXPORTS = {**MAP_EXPORTS, "dwca": export_darwin_core}
FORMATS = (*DELIMITERS, *SIGHTING_EXPORTS)


def export_table(
    spark: SparkSession,
    source: Source,
    file_format: str = "csv",
    table: str = "sightings",
    output_dir: str | None = None,
    request: str = "",
    derived: bool = False,
) -> DataFrame:
    """Write a table to a new folder, and return the exported rows.

    All rows are exported unless filtered by a ``request`` such as ``order=observed_on.desc&limit=10000``. For map
    formats, the limit counts only georeferenced sightings. With ``derived``, delimited output also includes the
    columns derived on import.
    """
    if table not in SNAPSHOT_TABLES:
        raise ValueError(
            f"unknown table {table!r}; choose from {list(SNAPSHOT_TABLES)}"
        )
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {list(FORMATS)}")
    if file_format in SIGHTING_EXPORTS and table != "sightings":
        raise ValueError(
            f"only sightings can be exported as {file_format}, not {table}"
        )
    tables = open_tables(spark, source)
    df = resolve_table(tables, table) if derived else tables[table]
    df = select_rows(
        ensure_parallelism(
            df.filter(is_located()) if file_format in MAP_EXPORTS else df
        ),
        request,
    )
    if file_format in DELIMITERS:
        return write_csv(df, output_folder(spark, output_dir), DELIMITERS[file_format])
    return SIGHTING_EXPORTS[file_format](
        spark, tables.including({table: df}), output_dir
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts per column, plus the total character count for string columns."""

    def build_stats_struct(field: StructField) -> Column:
        name = field.name
        length_sql = (
            f"coalesce(sum(copies * length({name})), 0)"
            if field.dataType == StringType()
            else "bigint(NULL)"
        )
        return F.expr(f"""struct(
            '{name}' AS column_name,
            coalesce(sum(copies), 0) div {len(df.columns)} AS row_count,
            coalesce(sum(copies) FILTER (WHERE {name} IS NOT NULL), 0) AS filled_count,
            count({name}) AS distinct_count,
            {length_sql} AS text_length
        )""")

    # The grouping sets yield one row per distinct value of each column, with all other columns null.
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        F.count("*").alias("copies")
    )
    return value_counts.agg(
        F.array(*map(build_stats_struct, df.schema)).alias("figures")
    ).select(F.inline("figures"))


def export_tables_csv(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export each of the four tables to its own folder, and return column statistics for downstream validation.

    The statistics are computed from the written files, not from the source.
    """
    if file_format not in DELIMITERS:
        raise ValueError(
            f"all tables can only be exported as one of {list(DELIMITERS)}, not {file_format!r}"
        )
    tables = open_tables(spark, source)
    folder = output_folder(spark, output_dir)

    def export(table: str) -> DataFrame:
        return column_stats(
            export_table(spark, tables, file_format, table, f"{folder}/{table}")
        )

    return union_with_label(
        dict(zip(SNAPSHOT_TABLES, run_concurrently(spark, export, SNAPSHOT_TABLES))),
        "table_name",
    )
