"""Publish the tables of a snapshot to a warehouse as a single version."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.ingest.summarising import read_summaries
from fieldtally.operators.parsing import finalize_table
from fieldtally.operators.photos import dedupe_photos
from fieldtally.operators.stacking import union_with_label
from fieldtally.operators.z_order import tile, with_z_order
from fieldtally.plans.monitoring import PROFILE_NOTE, PROFILES_TABLE, profile_sightings
from fieldtally.plans.shared import UNIQUE_PHOTOS_NOTE
from fieldtally.plans.summaries import SUMMARIES, stored_name
from fieldtally.schemas import SNAPSHOT_KEYS, SNAPSHOT_TABLES
from fieldtally.session import empty_table, run_concurrently
from fieldtally.sources.store import TILE, Draft, Store, Version
from fieldtally.sources.tables import Source, open_tables

# Metadata key for the fingerprint of the files that the live snapshot was imported from.
FINGERPRINT_NOTE = "fingerprint"


class NullKeyError(ValueError):
    """Raised when a table being published has rows with a null key."""

    def __init__(self, table: str, count: int):
        super().__init__(f"{count} rows of {table} have no {SNAPSHOT_KEYS[table]}")
        self.table, self.count = table, count


def create_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Initialize a new warehouse with empty, typed tables and summaries so reports work before the first import."""
    with Store.at(spark, warehouse).draft() as draft:
        if draft.tables:
            return
        for name, schema in SNAPSHOT_TABLES.items():
            draft.declare(name, finalize_table(empty_table(spark, schema), name).schema)
        for name, summary in read_summaries(draft).items():
            draft.declare(stored_name(name), summary.schema)
        draft.commit()


def _partition_by_location(sightings: DataFrame) -> DataFrame:
    """Cluster by Z-order and add the tile partition column, so box and radius queries skip most files and pages.

    The range partitioning key includes the UUID to spread sightings at a skewed location over several files.
    """
    partitioned = with_z_order(sightings).repartitionByRange("z_order", "sighting_uuid")
    return (
        partitioned.withColumn(TILE, tile())
        .sortWithinPartitions(TILE, "z_order")
        .drop("z_order")
    )


def stage_tables(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Stage tables in their published form and return the row counts observed during the write.

    The previous snapshot's summaries, fingerprint and profile note are cleared to prevent stale reads.
    """

    def stage_table(name: str) -> int:
        df = finalize_table(tables[name], name)
        metrics = Observation()
        if name == "sightings":
            df = _partition_by_location(df)
        draft.write(
            name,
            df.observe(
                metrics,
                F.count("*").alias("rows"),
                F.count(SNAPSHOT_KEYS[name]).alias("keys"),
            ),
        )
        if null_key_count := metrics.get["rows"] - metrics.get["keys"]:
            raise NullKeyError(name, null_key_count)
        return metrics.get["rows"]

    draft.drop(map(stored_name, SUMMARIES))
    draft.notes |= {FINGERPRINT_NOTE: None, PROFILE_NOTE: None}
    if "photos" in tables:
        draft.notes[UNIQUE_PHOTOS_NOTE] = True
    return dict(zip(tables, run_concurrently(draft.store.spark, stage_table, tables)))


def stage_profile(draft: Draft, sightings: DataFrame, import_id: int) -> DataFrame:
    """Profile the sightings and append the result to the profiles table under ``import_id``."""
    profile = profile_sightings(sightings).select(
        F.lit(import_id).cast("bigint").alias("import_id"), "*"
    )
    return draft.append(PROFILES_TABLE, profile)


def describe_version(version: Version) -> DataFrame:
    """Return the row count, linked row count and null value count of each published table.

    Linked rows are sightings with a point, taxa with a parent, photos of a known sighting, and observers with a sighting.
    """

    def count_rows_and_nulls(table: str, group_key: Column | str) -> DataFrame:
        nulls_sql = " + ".join(
            f"int(isnull({name}))" for name in SNAPSHOT_TABLES[table].names
        )
        return (
            version[table]
            .groupBy(group_key)
            .agg(F.expr("count(*) AS rows"), F.expr(f"sum({nulls_sql}) AS nulls"))
        )

    def count_by_not_null(table: str, column: str) -> DataFrame:
        return count_rows_and_nulls(table, F.expr(f"{column} IS NOT NULL AS linked"))

    def count_by_sighting_match(table: str, join_key: str) -> DataFrame:
        sighting_keys = (
            version["sightings"]
            .select(join_key)
            .distinct()
            .withColumn("linked", F.lit(True))
        )
        return count_rows_and_nulls(table, join_key).join(
            sighting_keys, join_key, "left"
        )

    counts_by_table = {
        "sightings": count_by_not_null("sightings", "point_lat"),
        "photos": count_by_sighting_match("photos", "sighting_uuid"),
        "taxa": count_by_not_null("taxa", "parent_id"),
        "observers": count_by_sighting_match("observers", "observer_id"),
    }
    metrics = [
        total("rows").alias("row_count"),
        total("rows", where="linked").alias("linked_count"),
        total("nulls").alias("null_fields"),
    ]
    return union_with_label(
        {table: df.agg(*metrics) for table, df in counts_by_table.items()}, "table_name"
    )


def snapshot_publish(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Atomically replace a warehouse's four tables and return statistics for the committed version."""
    tables = open_tables(spark, source)
    with Store.at(spark, warehouse).draft() as draft:
        stage_tables(draft, {name: tables[name] for name in SNAPSHOT_TABLES})
        return describe_version(draft.commit())


def photos_dedup(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate ``photos`` by photo id and store the result, with each id's input row count in ``copies``."""
    return Store.at(spark, store_dir).publish(
        "photos", dedupe_photos(open_tables(spark, source)["photos"])
    )


def import_profile(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    import_id: int | None = None,
) -> DataFrame:
    """Profile the sightings and append the result to the stored profiles. ``import_id`` defaults to the next id."""
    with Store.at(spark, store_dir).draft() as draft:
        if import_id is None:
            last_id = (
                draft[PROFILES_TABLE].agg(F.max("import_id")).first()[0]
                if PROFILES_TABLE in draft
                else 0
            )
            import_id = last_id + 1
        profile = stage_profile(
            draft, open_tables(spark, source)["sightings"], import_id
        )
        draft.commit()
    return profile.drop("import_id")
