"""Parse raw lines into typed rows and add the columns derived at load time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.ancestry import parent_id
from fieldtally.functions.fields import SPLIT_LINE, line_error, typed_values
from fieldtally.functions.selections import is_located
from fieldtally.operators.photos import dedupe_photos
from fieldtally.schemas import SNAPSHOT_TABLES


def parse_lines(lines: DataFrame, table: str, *passthrough_columns: str) -> DataFrame:
    """Parse ``line_text`` into the table's typed columns, after ``passthrough_columns``. Drop malformed lines."""
    schema = SNAPSHOT_TABLES[table]
    split_lines = lines.filter(line_error(schema).isNull()).selectExpr(
        *passthrough_columns, f"{SPLIT_LINE} AS fields"
    )
    return split_lines.selectExpr(*passthrough_columns, *typed_values(schema))


def parse_lines_or_nulls(lines: DataFrame, table: str) -> DataFrame:
    """Parse ``line_text`` into the table's typed columns. Malformed lines yield all nulls, including the key."""
    schema = SNAPSHOT_TABLES[table]
    fields = F.when(line_error(schema).isNull(), F.expr(SPLIT_LINE))
    return lines.select(fields.alias("fields")).selectExpr(*typed_values(schema))


def malformed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Return the lines that :func:`parse_lines` drops, with the ``reason`` and the offending ``column_name``."""
    validated = lines.withColumn("fault", line_error(SNAPSHOT_TABLES[table]))
    return validated.filter("fault IS NOT NULL").select(*lines.columns, "fault.*")


def finalize_table(df: DataFrame, table: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Apply table-specific transformations to parsed rows before publishing.

    Add point coordinates to sightings and ``parent_id`` to taxa, and deduplicate photos within each ``per`` group.
    """
    if table == "sightings":
        lon, lat = (
            F.when(is_located(), F.col(axis).cast("double"))
            for axis in ("longitude", "latitude")
        )
        return df.withColumns({"point_lon": lon, "point_lat": lat})
    if table == "taxa":
        return df.withColumn("parent_id", parent_id())
    if table == "photos":
        return dedupe_photos(df, per=per).drop("copies")
    return df
