"""All monthly dashboard series in one table, over rolling periods that end on an as-of date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import day_literal, month_start, now
from fieldtally.functions.selections import (
    LastYears,
    Period,
    is_dated,
    is_research,
    is_scored,
)
from fieldtally.operators.stacking import union_by_name, union_with_label
from fieldtally.plans.anomalies import THRESHOLDS
from fieldtally.plans.herps import herp_sightings
from fieldtally.plans.shared import count_by
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary
from fieldtally.presets import HERP_CLASSES, LAST_FIVE_YEARS, LAST_TEN_YEARS
from fieldtally.sources.tables import Source, open_tables


def _explode_periods(
    df: DataFrame,
    as_of_dates: Sequence[date],
    lookback: LastYears,
    date_col: str = "observed_on",
) -> DataFrame:
    """Add ``month`` and emit each row once per ``as_of`` date whose period contains it. Older rows are not read."""
    periods = {day: replace(lookback, as_of=day).period() for day in as_of_dates}
    overall_period = Period(periods[min(as_of_dates)].first, max(as_of_dates))
    matching_dates = F.array_compact(
        F.array(
            *(
                F.when(periods[day].contains(date_col), day_literal(day))
                for day in periods
            )
        )
    )
    filtered_df = df.filter(overall_period.contains(date_col)).withColumn(
        "month", month_start(date_col)
    )
    return filtered_df.withColumn("as_of", F.explode(matching_dates))


def compute_trends_as_of(
    spark: SparkSession, source: Source, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute :func:`rolling_trends` for several as-of dates without additional scans of the sightings."""
    tables = open_tables(spark, source)
    group_keys = ["as_of", "month"]
    sightings_df = tables["sightings"].filter(is_dated())
    first_seen_df = (
        sightings_df.dropna(subset="taxon_id")
        .groupBy("taxon_id")
        .agg(F.min(month_start()).alias("month"))
    )
    activity_df = _explode_periods(
        sightings_df.dropna(subset="observer_id"), as_of_dates, LAST_FIVE_YEARS
    )
    anomalies_df = sightings_df.filter(
        is_scored() & (F.col("anomaly_score") > THRESHOLDS[0])
    )
    series_inputs = {
        "new_taxa": _explode_periods(
            first_seen_df, as_of_dates, LAST_FIVE_YEARS, "month"
        ),
        "active_observers": activity_df.select(*group_keys, "observer_id").distinct(),
        "high_anomalies": _explode_periods(anomalies_df, as_of_dates, LAST_FIVE_YEARS),
    }
    series = {
        name: count_by(df, *group_keys, name="value")
        for name, df in series_inputs.items()
    }
    monthly_df = _explode_periods(
        get_summary(tables, "monthly"), as_of_dates, LAST_FIVE_YEARS, "month"
    )
    series["sightings"] = monthly_df.withColumnRenamed(COUNT_COLUMN, "value")
    class_counts_df = (
        _explode_periods(
            herp_sightings(tables, is_research(), HERP_CLASSES),
            as_of_dates,
            LAST_TEN_YEARS,
        )
        .groupBy(group_keys)
        .agg(*(F.count_if(name).alias(name) for name in HERP_CLASSES))
        .unpivot(group_keys, list(HERP_CLASSES), "series", "value")
    )
    trends_df = union_by_name([union_with_label(series, "series"), class_counts_df])
    return trends_df.filter("value > 0").select("as_of", "series", "month", "value")


def rolling_trends(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each ``series`` and ``month`` with a positive ``value`` in the five years to ``as_of`` (default today).

    'sightings' and 'new_taxa' cover the full months that start in that period. 'active_observers' and
    'high_anomalies' use its exact date range, as do the research-grade 'amphibia' and 'reptilia' over ten years.
    """
    return compute_trends_as_of(
        spark, source, [date.fromordinal((as_of or now()).toordinal())]
    )
