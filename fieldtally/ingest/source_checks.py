"""Compare source file ETags to decide whether the nightly import can be skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import MICROS_PER_DAY
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import with_previous_non_null
from fieldtally.operators.stacking import combine_single_rows
from fieldtally.sources.run_log import RunLog
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.store import Store
from fieldtally.sources.tables import Source, open_tables

# ETags are kept in a separate store so that a check never conflicts with a running import.
CHECKS_FOLDER = "source_checks"
ETAGS_TABLE = "source_etags"

_TIME_BUCKET_MICROS = 365 * MICROS_PER_DAY


def latest_etags(listings: DataFrame) -> DataFrame:
    """Return the latest non-empty ``etag`` for each file."""
    return (
        listings.filter("etag != ''")
        .groupBy("file_name")
        .agg(
            F.max("checked_at").alias("checked_at"),
            F.max_by("etag", "checked_at").alias("etag"),
        )
    )


def mark_changes(listings: DataFrame, stored_etags: DataFrame) -> DataFrame:
    """Return each listing's ``cached_etag`` from earlier checks and a ``changed`` flag.

    ``stored_etags`` holds ETags from checks that precede ``listings``. A file counts as changed if its
    current or previous ETag is unknown.
    """
    known_etag = F.expr("nullif(etag, '')")
    check_time = F.unix_micros("checked_at")
    checks = with_previous_non_null(
        listings,
        "cached_etag",
        known_etag,
        check_time,
        _TIME_BUCKET_MICROS,
        ["file_name"],
    )
    etag_lookup = stored_etags.select(
        "file_name", F.struct("checked_at", "etag").alias("memory")
    )
    return (
        lookup(checks, etag_lookup, "file_name", "left")
        .withColumn(
            "remembered_etag",
            F.expr("if(memory.checked_at < checked_at, memory.etag, NULL)"),
        )
        .withColumn("cached_etag", F.coalesce("cached_etag", "remembered_etag"))
        .selectExpr(
            "checked_at",
            "file_name",
            "cached_etag",
            "coalesce(etag != cached_etag, true) AS changed",
        )
    )


def import_skip_decision(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Report which files changed at each check, with ``action`` set on the rows of the latest check.

    The action is 'skip' if nothing changed and the last finished import succeeded, and 'import' otherwise.
    Each file's ETag is stored in the warehouse for the next check, and a skip is logged as a zero-duration run.
    """
    tables = open_tables(spark, source)
    warehouse = output_folder(spark, warehouse)
    store = Store(spark, f"{warehouse}/{CHECKS_FOLDER}")
    listings = tables["dump_listings"].drop("size_bytes")
    stored_etags = store.live().get(ETAGS_TABLE, listings.limit(0))
    checks = mark_changes(listings, stored_etags)
    latest_state = combine_single_rows(
        checks.selectExpr(
            "max(struct(unix_micros(checked_at) AS newest, changed)) AS check"
        ).select("check.*"),
        tables["import_log"].selectExpr(
            "max_by(status, id) FILTER (WHERE status IN ('completed', 'failed')) AS outcome",
            "max(id) AS last_id",
        ),
    ).first()
    can_skip = latest_state.changed is False and latest_state.outcome == "completed"

    store.publish(ETAGS_TABLE, latest_etags(listings.unionByName(stored_etags)))
    if can_skip:
        RunLog(spark, warehouse).skip(after_id=latest_state.last_id)
    is_latest_check = F.unix_micros("checked_at") == latest_state.newest
    return checks.withColumn(
        "action", F.when(is_latest_check, "skip" if can_skip else "import")
    )
