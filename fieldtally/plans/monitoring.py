"""Import health and data quality monitoring, evaluated at ``as_of`` (the current time by default).

The latest run is the one with the highest id.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    micros_since,
    now,
)
from fieldtally.functions.numbers import percent, ratio
from fieldtally.functions.selections import is_dated, is_located
from fieldtally.operators.ranking import top_rows
from fieldtally.operators.stacking import combine_single_rows
from fieldtally.presets import ALL_GRADES
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.tables import Source, Tables, open_tables

PROFILES_TABLE = "import_profiles"
# Metadata key for the id of the import whose profile describes the current sightings.
PROFILE_NOTE = "profiled_import"
HUNG_AFTER_HOURS = 4

_ROW_COUNTS = [f"{table}_count" for table in SNAPSHOT_TABLES]


class AlertRule(NamedTuple):
    """An alert fires when its value is above the threshold."""

    threshold: float
    severity: str


RULES = {
    "import_stale": AlertRule(36, "warning"),
    "import_failed": AlertRule(0, "critical"),
    "count_drop": AlertRule(10, "warning"),
    "import_hung": AlertRule(0, "critical"),
    "null_taxon": AlertRule(15, "warning"),
    "stale_sightings": AlertRule(90, "warning"),
    "geo_collapse": AlertRule(0, "critical"),
}


def _evaluate_alerts(
    metrics: DataFrame, values: Mapping[str, Column], rules: Mapping[str, AlertRule]
) -> DataFrame:
    """Evaluate a single row of metrics into one row per rule. A null value neither fires nor clears the alert."""
    rule_structs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            value.cast("double").alias("value"),
            F.lit(float(rules[name].threshold)).alias("threshold"),
            F.lit(rules[name].severity).alias("severity"),
        )
        for name, value in values.items()
    ]
    evaluated = metrics.select(F.inline(F.array(*rule_structs)))
    return evaluated.selectExpr(
        "rule_name", "value", "threshold", "value > threshold AS firing", "severity"
    )


def _latest(expr: str, *statuses: str) -> Column:
    """Return ``expr`` for the latest run with one of the statuses, or with any status if none are given."""
    eligible = F.col("status").isin(*statuses) if statuses else F.lit(True)
    return F.max_by(F.expr(expr), F.when(eligible, F.col("id")))


def drop_percent(previous: str, current: str) -> Column:
    """Return the percentage decrease in a count: negative for growth, 0 if either is null or ``previous`` <= 0."""
    decrease_pct = f"100 * (double({previous}) - {current}) / {previous}"
    return F.expr(f"coalesce(if({previous} > 0, {decrease_pct}, NULL), 0D)")


def profile_sightings(sightings: DataFrame) -> DataFrame:
    """Return a single-row profile with null rates, date range, counts per quality grade and bounding box."""
    missing = {
        "taxon": F.col("taxon_id").isNull(),
        "location": ~is_located(),
        "observed_on": ~is_dated(),
    }
    return sightings.agg(
        *(
            percent(F.count_if(cond), F.count("*"), 2).alias(f"null_{name}_pct")
            for name, cond in missing.items()
        ),
        F.min("observed_on").alias("min_observed_on"),
        F.max("observed_on").alias("max_observed_on"),
        *(
            F.expr(f"count_if(quality_grade = '{grade}') AS quality_{grade}")
            for grade in ALL_GRADES
        ),
        F.min("latitude").alias("bbox_min_lat"),
        F.max("latitude").alias("bbox_max_lat"),
        F.min("longitude").alias("bbox_min_lon"),
        F.max("longitude").alias("bbox_max_lon"),
    )


def _current_profile(tables: Tables) -> DataFrame:
    """Return the profile stored with the sightings, or compute one if none was stored."""
    if import_id := tables.notes.get(PROFILE_NOTE):
        return tables[PROFILES_TABLE].filter(F.col("import_id") == import_id)
    return profile_sightings(tables["sightings"])


def import_alerts(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    rules: Mapping[str, AlertRule] = RULES,
) -> DataFrame:
    """Evaluate alerts on hours since the last completed or skipped run, failure, row count drop and hung runs."""
    log = open_tables(spark, source)["import_log"]
    as_of = as_of or now()
    is_hung = (F.col("status") == "running") & (
        micros_since("started_at", as_of) > HUNG_AFTER_HOURS * MICROS_PER_HOUR
    )
    last_two_completed = top_rows(log.filter("status = 'completed'"), [F.desc("id")], 2)
    metrics = combine_single_rows(
        log.agg(
            _latest("finished_at", "completed", "skipped").alias("checked_in_at"),
            _latest("status").alias("status"),
            F.count_if(is_hung).alias("hung"),
        ),
        last_two_completed.selectExpr(
            "max(if(rank_no = 1, sightings_count, NULL)) AS latest_count",
            "max(if(rank_no = 2, sightings_count, NULL)) AS previous_count",
        ),
    )
    values = {
        "import_stale": micros_since("checked_in_at", as_of) / MICROS_PER_HOUR,
        "import_failed": F.col("status").eqNullSafe("failed"),
        "count_drop": drop_percent("previous_count", "latest_count"),
        "import_hung": F.col("hung"),
    }
    return _evaluate_alerts(metrics, values, rules)


def data_quality_alerts(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    rules: Mapping[str, AlertRule] = RULES,
) -> DataFrame:
    """Evaluate alerts on the null taxon rate, days since the latest sighting and a collapsed bounding box."""
    bbox_collapsed = (
        "bbox_max_lat - bbox_min_lat < 1 AND bbox_max_lon - bbox_min_lon < 1"
    )
    values = {
        "null_taxon": F.col("null_taxon_pct"),
        "stale_sightings": epoch_micros(as_of or now()) / MICROS_PER_DAY
        - F.unix_date("max_observed_on"),
        "geo_collapse": F.expr(bbox_collapsed).eqNullSafe(True),
    }
    return _evaluate_alerts(_current_profile(open_tables(spark, source)), values, rules)


def import_health(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Summarise the last finished run and the last successful load in a single row for uptime monitors.

    The result is empty until a run has finished.
    """
    metrics = open_tables(spark, source)["import_log"].agg(
        _latest("struct(*)", "completed", "skipped", "failed").alias("ended"),
        _latest("struct(*)", "completed").alias("loaded"),
        _latest("status").alias("current_status"),
        F.count("*").alias("total_runs"),
        F.expr("count_if(status = 'completed') AS completed_runs"),
        F.expr("count_if(status = 'failed') AS failed_runs"),
    )
    hours = ratio(
        micros_since("ended.finished_at", as_of),
        F.lit(MICROS_PER_HOUR),
        places=1,
        digits=12,
    )
    return metrics.filter("ended IS NOT NULL").select(
        F.col("ended.status").alias("last_import_status"),
        F.col("ended.finished_at").alias("last_import_at"),
        hours.alias("hours_since_import"),
        F.col("ended.duration_seconds").alias("last_import_duration_seconds"),
        F.col("ended.error_message").alias("last_error"),
        F.col("loaded.finished_at").alias("last_completed_at"),
        *(f"loaded.{name}" for name in _ROW_COUNTS),
        *metrics.columns[2:],
    )


def import_history(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    recent_runs: int = 20,
    trend_days: int = 90,
) -> DataFrame:
    """Return ``recent`` runs of any status, plus completed runs flagged ``in_trend`` for duration and row charts."""
    log = open_tables(spark, source)["import_log"]
    as_of = as_of or now()
    min_recent_id = (
        log.orderBy(F.desc("id")).limit(recent_runs).agg(F.min("id")).scalar()
    )
    trend_bounds = epoch_micros(as_of - timedelta(days=trend_days)), epoch_micros(as_of)
    return log.select(
        *("id", "started_at", "finished_at", "status"),
        F.expr("concat(duration_seconds, 's') AS duration"),
        *_ROW_COUNTS,
        "error_message",
        (F.col("id") >= min_recent_id).eqNullSafe(True).alias("recent"),
        (
            (F.col("status") == "completed")
            & F.unix_micros("started_at").between(*trend_bounds)
        ).alias("in_trend"),
    ).filter("recent OR in_trend")
