"""Build, store and refresh the dashboard summaries.

Each job writes to the store at ``store_dir``. If that is also the source warehouse, subsequent reports on
that warehouse read the stored summaries.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import year_month
from fieldtally.functions.numbers import total
from fieldtally.operators.changes import apply_changes, diff_tables
from fieldtally.operators.stacking import union_with_label
from fieldtally.plans.overview import CATEGORY_SUMMARIES, overview_categories
from fieldtally.plans.summaries import COUNT_COLUMN, SUMMARIES, stored_name
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.session import empty_table, run_concurrently
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import Draft, Store, Version
from fieldtally.sources.tables import Source, Tables, open_tables

# Summaries that are plain sighting counts and can therefore be refreshed with a row-level merge.
REFRESHABLE = ("monthly", "grades", "taxa", "observers", "ranks", "grid")


def _check_names(names: Collection[str], allowed: Collection[str]) -> None:
    if unknown := sorted(set(names) - set(allowed)):
        raise ValueError(f"unknown summaries {unknown}; choose from {list(allowed)}")


def stage_summaries(draft: Draft, tables: Tables, names: Collection[str]) -> None:
    """Build and stage summaries concurrently. A rollup runs after its upstream summary and reads the staged output."""
    _check_names(names, SUMMARIES)

    def build_summary(name: str, inputs: Tables) -> None:
        stored = draft.write(stored_name(name), SUMMARIES[name].build(inputs))
        for dependent in names:
            if SUMMARIES[dependent].built_from == name:
                build_summary(dependent, inputs.including({stored_name(name): stored}))

    base_tables = tables.inputs_only()
    root_names = [name for name in names if SUMMARIES[name].built_from not in names]
    run_concurrently(
        tables.spark, lambda name: build_summary(name, base_tables), root_names
    )


def read_summaries(
    version: Version, names: Collection[str] = tuple(SUMMARIES)
) -> dict[str, DataFrame]:
    """Read summaries from a version. A summary not yet built is returned as an empty DataFrame with its schema."""
    spark = version.store.spark

    def build_empty(name: str) -> DataFrame:
        empty_tables = {
            table: empty_table(spark, schema)
            for table, schema in SNAPSHOT_TABLES.items()
        }
        return SUMMARIES[name].build(open_tables(spark, empty_tables))

    return {
        name: (
            version[stored_name(name)]
            if stored_name(name) in version
            else build_empty(name)
        )
        for name in names
    }


def store_summaries(
    spark: SparkSession,
    source: Source,
    store_dir: str | None,
    names: Collection[str] = tuple(SUMMARIES),
) -> dict[str, DataFrame]:
    """Rebuild the named summaries, commit them atomically and return them.

    The old summaries stay readable during the rebuild. If any build fails, they stay live and the draft is discarded.
    """
    with Store.at(spark, store_dir).draft() as draft:
        stage_summaries(draft, open_tables(spark, source), names)
        return read_summaries(draft.commit(), names)


def _store_summary(
    spark: SparkSession, source: Source, store_dir: str | None, name: str
) -> DataFrame:
    return store_summaries(spark, source, store_dir, [name])[name]


def summary_monthly(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store sighting counts per calendar month, for trend and seasonality charts."""
    return _store_summary(spark, source, store_dir, "monthly")


def summary_taxon_counts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store sighting counts for each taxon in ``taxa`` with at least one sighting."""
    return _store_summary(spark, source, store_dir, "taxa")


def summary_observer_counts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store sighting counts for each observer in ``observers`` with at least one sighting."""
    return _store_summary(spark, source, store_dir, "observers")


def summary_density_grid(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store sighting counts per node of the one-degree world grid."""
    return _store_summary(spark, source, store_dir, "grid")


def summary_herp_grid(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store amphibian and reptile sighting counts per half-degree node and grade, for ``herp_density_map``."""
    return _store_summary(spark, source, store_dir, "herp_grid")


def summary_species_sets(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store the sets of amphibian and reptile species per 0.1-degree node and grade."""
    return _store_summary(spark, source, store_dir, "species_sets")


def summary_species_area(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store the area and species counts of grid cells at five scales, for ``species_area_table``."""
    return _store_summary(spark, source, store_dir, "species_area")


def summary_category_counts(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Store sighting counts per grade and per rank and photo counts per license, and return their union."""
    stored = store_summaries(spark, source, store_dir, CATEGORY_SUMMARIES.values())
    return overview_categories(
        spark, {stored_name(name): df for name, df in stored.items()}
    )


def summary_rebuild(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all ten summaries, commit them atomically, and return each one's row count and summed counts."""
    metrics = {
        name: df.agg(
            F.count("*").alias("row_count"), total(SUMMARIES[name].count).alias("total")
        )
        for name, df in store_summaries(spark, source, store_dir).items()
    }
    return union_with_label(metrics, "summary_name")


def _describe_changes(changes: DataFrame, name: str) -> DataFrame:
    formatted_keys = {
        "monthly": year_month("month"),
        "grid": F.expr("concat(int(node_lat), ',', int(node_lon))"),
    }
    return changes.filter(f"NOT old.{COUNT_COLUMN} <=> new.{COUNT_COLUMN}").select(
        formatted_keys.get(name, F.col(SUMMARIES[name].keys[0]).cast("string")).alias(
            "group_key"
        ),
        F.col(f"old.{COUNT_COLUMN}").alias("old_count"),
        F.col(f"new.{COUNT_COLUMN}").alias("new_count"),
        "action",
    )


def refresh_summaries(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    names: Collection[str] = REFRESHABLE,
) -> DataFrame:
    """Merge changed counts from a new snapshot into the stored summaries and return the changes.

    The diff runs on aggregates because counting shuffles little data, whereas a row-level join would
    shuffle both snapshots in full. Unchanged summaries are not rewritten. An updated name, rank or
    login is also merged, but is not reported as a change.
    """
    _check_names(names, REFRESHABLE)
    with Store.at(spark, store_dir).draft() as draft:
        tables = open_tables(spark, source).inputs_only()

        def refresh_summary(name: str) -> DataFrame:
            stored = draft[stored_name(name)]
            keys = SUMMARIES[name].keys
            diff = diff_tables(stored, SUMMARIES[name].build(tables), keys).filter(
                "action IS NOT NULL"
            )
            changes = materialize(diff, "summary-changes")
            if not changes.isEmpty():
                draft.write(stored_name(name), apply_changes(stored, changes, keys))
            return _describe_changes(changes, name)

        reports = run_concurrently(spark, refresh_summary, names)
        draft.commit()
    return union_with_label(dict(zip(names, reports)), "summary_name")


def summary_refresh(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    names: Collection[str] = REFRESHABLE,
) -> DataFrame:
    """Refresh stored summaries from ``sightings``. Missing summaries are first seeded from ``prior_sightings``."""
    tables = open_tables(spark, source)
    store = Store.at(spark, store_dir)
    live_version = store.live()
    if missing := [name for name in names if stored_name(name) not in live_version]:
        store_summaries(
            spark,
            tables.including({"sightings": tables["prior_sightings"]}),
            store.root,
            missing,
        )
    return refresh_summaries(spark, tables, store.root, names)
