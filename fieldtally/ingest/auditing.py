"""Primary key uniqueness and referential integrity checks. Neither constraint is enforced at load time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.ancestry import parent_id
from fieldtally.operators.stacking import union_by_name, union_with_label
from fieldtally.sources.tables import Source, Tables, open_tables

# Maps each primary key to the foreign keys that reference it.
KEYS = {
    "sightings.sighting_uuid": ["photos.sighting_uuid"],
    "photos.photo_id": [],
    "taxa.taxon_id": ["sightings.taxon_id", "taxa.parent_id"],
    "observers.observer_id": ["sightings.observer_id", "photos.observer_id"],
}


def _select_key_values(tables: Tables, qualified_name: str) -> DataFrame:
    table, column = qualified_name.split(".")
    return tables[table].select(
        (parent_id() if column == "parent_id" else F.col(column)).alias("value")
    )


def _audit_key(tables: Tables, primary_key: str, foreign_keys: list[str]) -> DataFrame:
    """Audit a primary key and its foreign keys by counting rows per value over their union, avoiding join skew."""
    columns = dict(enumerate([primary_key, *foreign_keys]))
    value_counts_df = (
        union_with_label(
            {
                index: _select_key_values(tables, name)
                for index, name in columns.items()
            },
            "column",
        )
        .groupBy("value")
        .agg(
            *(F.expr(f"count_if(column = {index}) AS rows{index}") for index in columns)
        )
    )

    def build_check(index: int) -> Column:
        count_col = f"rows{index}"
        check_type, is_violation = (
            ("key", "rows0 > 1")
            if index == 0
            else ("reference", f"rows0 = 0 AND {count_col} > 0")
        )
        return F.expr(f"""struct(
            '{check_type}' AS check_type,
            '{columns[index]}' AS column_name,
            coalesce(sum({count_col}), 0) AS checked_rows,
            coalesce(sum({count_col}) FILTER (WHERE value IS NULL), 0) AS null_rows,
            coalesce(sum({count_col}) FILTER (WHERE value IS NOT NULL AND {is_violation}), 0) AS bad_rows,
            count(value) FILTER (WHERE {is_violation}) AS bad_values
        )""")

    return value_counts_df.agg(
        F.array(*map(build_check, columns)).alias("checks")
    ).select(F.inline("checks"))


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of duplicate counts per primary key and one row of orphan counts per foreign key."""
    tables = open_tables(spark, source)
    return union_by_name(
        _audit_key(tables, primary_key, foreign_keys)
        for primary_key, foreign_keys in KEYS.items()
    )
