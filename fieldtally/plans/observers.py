"""Observer counts, activity and leaderboards. An ``observer_id`` of 0 selects all observers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import month_start
from fieldtally.functions.numbers import median_count, ratio, total
from fieldtally.functions.selections import DateRange, is_dated
from fieldtally.operators.ranking import count_desc_order, running_total, top_rows
from fieldtally.plans.shared import observer_label, with_photo_count
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary
from fieldtally.presets import LAST_FIVE_YEARS
from fieldtally.sources.tables import Source, Tables, open_tables

# SQL conditions that bucket observers by sighting count.
ACTIVITY_CLASSES = {
    "with_1": "= 1",
    "with_2_10": "BETWEEN 2 AND 10",
    "with_11_100": "BETWEEN 11 AND 100",
    "with_101_1k": "BETWEEN 101 AND 1000",
    "with_1k_10k": "BETWEEN 1001 AND 10000",
    "with_over_10k": "> 10000",
}


def _observer_sightings(tables: Tables, observer_id: int) -> DataFrame:
    sightings = tables["sightings"]
    return (
        sightings.filter(F.col("observer_id") == observer_id)
        if observer_id
        else sightings
    )


def observer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the distribution of sighting counts across known observers with any sightings."""
    return get_summary(open_tables(spark, source), "observers").agg(
        F.count("*").alias("observers"),
        total(COUNT_COLUMN).alias("sightings"),
        ratio(F.sum(COUNT_COLUMN), F.count("*"), places=1).alias("mean_sightings"),
        median_count(COUNT_COLUMN).alias("median_sightings"),
        *(
            F.expr(f"count_if({COUNT_COLUMN} {cond}) AS {name}")
            for name, cond in ACTIVITY_CLASSES.items()
        ),
    )


def observer_growth(
    spark: SparkSession,
    source: Source,
    period: DateRange = LAST_FIVE_YEARS,
    observer_id: int = 0,
) -> DataFrame:
    """Count active, new and cumulative new observers for each month of the period.

    An observer is new in the month of their first-ever sighting. Sightings with a null ``observer_id`` are
    excluded from the active count, but together count as one new observer.
    """
    observer_months = (
        _observer_sightings(open_tables(spark, source), observer_id)
        .filter(is_dated())
        .groupBy("observer_id", month_start().alias("month"))
        .agg(F.bool_or(period.contains()).alias("in_period"))
        .withColumn(
            "is_first",
            F.col("month") == F.min("month").over(Window.partitionBy("observer_id")),
        )
    )
    monthly = observer_months.groupBy("month").agg(
        F.expr("count_if(in_period AND observer_id IS NOT NULL) AS active_observers"),
        F.count_if("is_first").alias("new_observers"),
        F.bool_or("in_period").alias("in_period"),
    )
    months_in_period = monthly.filter("in_period").drop("in_period")
    return months_in_period.withColumn(
        "cumulative_observers", running_total("new_observers", "month")
    )


def observer_detail(
    spark: SparkSession, source: Source, observer_id: int = 0, limit: int = 50
) -> DataFrame:
    """Return the top observers by ``activity``: their photo count plus their sightings without a photo.

    Results are grouped by login and name, so observers who share both are merged into one row.
    """
    tables = open_tables(spark, source)
    sightings = with_photo_count(
        _observer_sightings(tables, observer_id), tables, few=bool(observer_id)
    )
    per_taxon = sightings.groupBy("observer_id", "taxon_id").agg(
        F.expr("sum(greatest(photo_count, 1)) AS activity"),
        F.count("*").alias("sightings"),
        F.sum("photo_count").alias("photos"),
        F.min("observed_on").alias("first_sighting"),
        F.max("observed_on").alias("latest_sighting"),
    )
    stats = (
        per_taxon.join(tables["observers"], "observer_id")
        .groupBy("login", "name")
        .agg(
            F.sum("activity").alias("activity"),
            F.sum("sightings").alias("sightings"),
            F.count_distinct("taxon_id").alias("species"),
            F.sum("photos").alias("photos"),
            F.min("first_sighting").alias("first_sighting"),
            F.max("latest_sighting").alias("latest_sighting"),
        )
    )
    return top_rows(stats, count_desc_order("activity", "login", "name"), limit).select(
        "rank_no", *stats.columns
    )


def observer_diversity(
    spark: SparkSession, source: Source, observer_id: int = 0, limit: int = 20
) -> DataFrame:
    """Return the known observers who recorded the most distinct taxa, at any rank."""
    tables = open_tables(spark, source)
    sightings = _observer_sightings(tables, observer_id)
    counts = sightings.groupBy("observer_id").agg(
        F.count_distinct("taxon_id").alias("species")
    )
    ranked = top_rows(
        counts.join(tables["observers"], "observer_id"),
        count_desc_order("species", "observer_id"),
        limit,
    )
    return ranked.select(
        "rank_no", "observer_id", observer_label().alias("observer"), "species"
    )
