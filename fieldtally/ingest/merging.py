"""Diff sightings snapshots and merge them into a table that tracks when each row was added and last changed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import day_literal
from fieldtally.operators.changes import diff_tables
from fieldtally.presets import PRIOR_SNAPSHOT_DAY, SNAPSHOT_DAY
from fieldtally.schemas import SIGHTINGS
from fieldtally.sources.store import Store
from fieldtally.sources.tables import Source, open_tables

MERGED_TABLE = "merged_sightings"

_KEY, *_VALUES = SIGHTINGS.names


def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sightings added, removed or changed since ``prior_sightings``, with the changed column names."""
    tables = open_tables(spark, source)
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in _VALUES
    )
    return (
        diff_tables(tables["prior_sightings"], tables["sightings"], [_KEY])
        .filter("action IS NOT NULL")
        .selectExpr(
            _KEY,
            "CASE action WHEN 'insert' THEN 'added' WHEN 'delete' THEN 'removed' ELSE 'changed' END AS change_type",
            f"if(action = 'update', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old.taxon_id AS old_taxon_id",
            "new.taxon_id AS new_taxon_id",
            "old.quality_grade AS old_grade",
            "new.quality_grade AS new_grade",
        )
    )


def merge_sightings(store: Store, snapshot: DataFrame, day: date) -> DataFrame:
    """Merge a full snapshot into the stored table, tracking each row's ``added_on`` and ``changed_on`` dates.

    Inserts, updates and deletes are committed atomically, so an interrupted merge is safe to rerun.
    The merge is idempotent: applying the same snapshot again changes nothing.
    """
    merge_date = day_literal(day)
    with store.draft() as draft:
        if MERGED_TABLE in draft:
            current_rows = diff_tables(draft[MERGED_TABLE], snapshot, [_KEY]).filter(
                "new IS NOT NULL"
            )
            merged = current_rows.select(
                _KEY,
                "new.*",
                F.coalesce("old.added_on", merge_date).alias("added_on"),
                F.when(F.col("action").isNull(), F.col("old.changed_on"))
                .otherwise(merge_date)
                .alias("changed_on"),
            )
        else:
            merged = snapshot.withColumns(
                {"added_on": merge_date, "changed_on": merge_date}
            )
        stored = draft.write(MERGED_TABLE, merged)
        draft.commit()
    return stored


def snapshot_merge(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
    prior_day: date = PRIOR_SNAPSHOT_DAY,
) -> DataFrame:
    """Merge ``sightings`` into the stored table and return it. A new store is seeded from ``prior_sightings``."""
    tables = open_tables(spark, source)
    store = Store.at(spark, store_dir)
    if MERGED_TABLE not in store.live():
        merge_sightings(store, tables["prior_sightings"], prior_day)
    return merge_sightings(store, tables["sightings"], day)
