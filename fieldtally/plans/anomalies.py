"""Reports on anomaly scores (how unusual a sighting is for its location). Null, NaN and infinity are excluded."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import month_start
from fieldtally.functions.numbers import bucket_index, label_at
from fieldtally.functions.selections import DateRange, is_located, is_scored, is_species
from fieldtally.operators.ranking import count_desc_order, top_rows
from fieldtally.operators.stacking import union_with_label
from fieldtally.plans.shared import count_by
from fieldtally.presets import LAST_FIVE_YEARS
from fieldtally.sources.tables import Source, open_tables

# Dashboard threshold options; a score above the selected threshold is "high".
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def _read_scored_sightings(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["sightings"].filter(is_scored())


def _mean_score() -> Column:
    return F.round(F.avg("anomaly_score"), 4)


def _is_above(threshold: float) -> Column:
    return F.col("anomaly_score") > float(threshold)


def anomaly_totals(
    spark: SparkSession, source: Source, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count the scores above each threshold, alongside the overall score count and mean."""
    threshold_counts = [
        F.struct(
            F.lit(Decimal(str(threshold))).cast("decimal(3,2)").alias("threshold"),
            F.count_if(_is_above(threshold)).alias("high_anomaly"),
        )
        for threshold in thresholds
    ]
    totals = _read_scored_sightings(spark, source).agg(
        F.array(*threshold_counts).alias("above"),
        F.count("*").alias("with_scores"),
        _mean_score().alias("mean_score"),
    )
    return totals.select(F.inline("above"), "with_scores", "mean_score")


def anomaly_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count sightings in ten score buckets. Scores below 0 fall in the first and scores above 1 in the last."""
    bucket = bucket_index("anomaly_score", [step / 10 for step in range(1, 10)])
    labels = [f"{step / 10}-{(step + 1) / 10}" for step in range(10)]
    counts = count_by(_read_scored_sightings(spark, source), bucket.alias("tenth"))
    return counts.select(
        label_at(F.col("tenth"), labels).alias("score_range"), "sightings"
    )


def anomaly_monthly(
    spark: SparkSession,
    source: Source,
    period: DateRange = LAST_FIVE_YEARS,
    threshold: float = THRESHOLDS[0],
) -> DataFrame:
    """Return the mean score and the number of high scores for each month of the period."""
    return (
        _read_scored_sightings(spark, source)
        .filter(period.contains())
        .groupBy(month_start().alias("month"))
        .agg(
            _mean_score().alias("avg_score"),
            F.count_if(_is_above(threshold)).alias("high_anomaly_count"),
        )
    )


def anomaly_outliers(
    spark: SparkSession,
    source: Source,
    threshold: float = THRESHOLDS[0],
    table_rows: int = 50,
    map_points: int = 5000,
) -> DataFrame:
    """Return the top-scoring sightings: a short 'table' list and a 'map' list of geolocated ones above the threshold.

    Limits are applied before joining to taxa to keep the join input small.
    """
    tables = open_tables(spark, source)
    scored = _read_scored_sightings(spark, tables)

    def take_top(
        df: DataFrame, limit: int, score_scale: int, coord_scale: int
    ) -> DataFrame:
        rounded = {
            axis: F.round(axis, coord_scale).cast("decimal(16,10)")
            for axis in ("latitude", "longitude")
        }
        rounded["score"] = F.round("anomaly_score", score_scale)
        return top_rows(
            df, count_desc_order("anomaly_score", "sighting_uuid"), limit
        ).withColumns(rounded)

    rankings = {
        "table": take_top(scored, table_rows, score_scale=4, coord_scale=3),
        "map": take_top(
            scored.filter(is_located() & _is_above(threshold)),
            map_points,
            score_scale=3,
            coord_scale=10,
        ),
    }
    enriched = union_with_label(rankings, "list_name").join(
        tables["taxa"], "taxon_id", "left"
    )
    detail_columns = [
        "name AS species",
        "rank",
        "quality_grade",
        "observed_on",
        "latitude",
        "longitude",
    ]
    return enriched.selectExpr(
        "list_name", "rank_no", "sighting_uuid", "score", *detail_columns
    )


def anomaly_by_taxon(
    spark: SparkSession, source: Source, min_sightings: int = 10, limit: int = 20
) -> DataFrame:
    """Return two rankings by mean score: the top species with at least ``min_sightings``, and all taxonomic ranks."""
    tables = open_tables(spark, source)
    per_taxon = (
        _read_scored_sightings(spark, tables)
        .groupBy("taxon_id")
        .agg(F.count("*").alias("scores"), F.sum("anomaly_score").alias("score_sum"))
        .join(tables["taxa"], "taxon_id")
    )

    def average_by(df: DataFrame, label_column: str) -> DataFrame:
        return df.groupBy(F.col(label_column).alias("label")).agg(
            F.round(F.sum("score_sum") / F.sum("scores"), 4).alias("avg_score"),
            F.sum("scores").alias("sightings"),
        )

    order = count_desc_order("avg_score", "label")
    species = average_by(per_taxon.filter(is_species()), "name").filter(
        F.col("sightings") >= min_sightings
    )
    ranks = average_by(per_taxon.filter("rank IS NOT NULL"), "rank")
    rankings = {
        "species": top_rows(species, order, limit),
        "rank": ranks.withColumn("rank_no", F.row_number().over(Window.orderBy(order))),
    }
    return union_with_label(rankings, "list_name").select(
        "list_name", "rank_no", "label", "avg_score", "sightings"
    )
