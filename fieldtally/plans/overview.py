"""Overview reports that summarize the full dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import month_name, month_start
from fieldtally.functions.numbers import percent, total
from fieldtally.functions.selections import DateRange, is_dated, is_research
from fieldtally.operators.photos import photos_per_sighting
from fieldtally.operators.ranking import count_desc_order, running_total, top_rows
from fieldtally.operators.stacking import combine_single_rows, union_with_label
from fieldtally.plans.shared import count_by, observer_label, sum_by, unique_photos
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary
from fieldtally.presets import LAST_FIVE_YEARS
from fieldtally.sources.tables import Source, open_tables

CATEGORY_SUMMARIES = {"grade": "grades", "rank": "ranks", "license": "licenses"}


def overview_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with table counts, the research-grade percentage of graded sightings, and photo coverage.

    Coverage counts every sighting referenced by a photo, including orphaned references, so it can exceed 100%.
    """
    tables = open_tables(spark, source)
    metrics = combine_single_rows(
        tables["sightings"].agg(
            F.count("*").alias("sightings"),
            percent(F.count_if(is_research()), F.count("quality_grade")).alias(
                "research_pct"
            ),
        ),
        photos_per_sighting(unique_photos(tables)).agg(
            total("photo_count").alias("photos"), F.count("*").alias("photographed")
        ),
        count_by(tables["taxa"], name="taxa"),
        count_by(tables["observers"], name="observers"),
    )
    coverage = percent(F.col("photographed"), F.col("sightings"), digits=20).alias(
        "with_photos_pct"
    )
    return metrics.select(
        "sightings", "photos", "taxa", "observers", "research_pct", coverage
    )


def overview_leaders(
    spark: SparkSession, source: Source, taxa: int = 20, observers: int = 30
) -> DataFrame:
    """Return the top taxa and top observers by sighting count, breaking ties by ascending ID."""
    tables = open_tables(spark, source)
    ranking_inputs = {
        "taxa": (
            get_summary(tables, "taxa").select("taxon_id", "name", COUNT_COLUMN),
            taxa,
        ),
        "observers": (
            get_summary(tables, "observers").select(
                "observer_id", observer_label(), COUNT_COLUMN
            ),
            observers,
        ),
    }
    leaderboards = {
        name: top_rows(
            df.toDF("id", "label", "sightings"),
            count_desc_order("sightings", "id"),
            limit,
        )
        for name, (df, limit) in ranking_inputs.items()
    }
    return union_with_label(leaderboards, "list_name").select(
        "list_name", "rank_no", "id", "label", "sightings"
    )


def overview_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return sighting counts by 'grade' and by 'rank', and photo counts by 'license'."""
    tables = open_tables(spark, source)
    counts = {
        category: get_summary(tables, name).toDF("label", "total")
        for category, name in CATEGORY_SUMMARIES.items()
    }
    return union_with_label(counts, "summary_name")


def overview_monthly(
    spark: SparkSession, source: Source, period: DateRange = LAST_FIVE_YEARS
) -> DataFrame:
    """Return the sighting count for each month that starts within the period."""
    monthly_counts = get_summary(open_tables(spark, source), "monthly")
    return monthly_counts.filter(period.contains("month")).withColumnRenamed(
        COUNT_COLUMN, "sightings"
    )


def overview_seasonality(
    spark: SparkSession, source: Source, period: DateRange = LAST_FIVE_YEARS
) -> DataFrame:
    """Return sighting counts by month of year, summed over the months that start within the period."""
    seasonal_counts = sum_by(
        overview_monthly(spark, source, period), F.month("month").alias("month_no")
    )
    return seasonal_counts.select(
        "month_no", month_name("month_no").alias("month_name"), "sightings"
    )


def overview_density_map(
    spark: SparkSession, source: Source, limit: int = 5000
) -> DataFrame:
    """Return the top one-degree grid nodes by sighting count, for the world map."""
    nodes = get_summary(open_tables(spark, source), "grid").withColumnRenamed(
        COUNT_COLUMN, "sightings"
    )
    top_nodes = top_rows(
        nodes, count_desc_order("sightings", "node_lat", "node_lon"), limit
    )
    return top_nodes.select("rank_no", "node_lat", "node_lon", "sightings")


def grade_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct quality grades in the data, to populate a dashboard's grade selector."""
    return get_summary(open_tables(spark, source), "grades").select("quality_grade")


def taxon_discovery(
    spark: SparkSession, source: Source, period: DateRange = LAST_FIVE_YEARS
) -> DataFrame:
    """Count the taxa whose first-ever sighting falls in each month of the period, with a running total."""
    first_seen = (
        open_tables(spark, source)["sightings"]
        .filter(is_dated() & F.col("taxon_id").isNotNull())
        .groupBy("taxon_id")
        .agg(month_start(F.min("observed_on")).alias("month"))
    )
    monthly_counts = count_by(
        first_seen.filter(period.contains("month")), "month", name="new_taxa"
    )
    return monthly_counts.withColumn(
        "cumulative_taxa", running_total("new_taxa", "month")
    )
