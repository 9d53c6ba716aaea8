"""Approximate distinct counts and quantiles using mergeable sketches.

Sketch size is bounded regardless of input size. Stored sketches can be rolled up to any range of months or
any coarser grid without rescanning the sightings.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.functions.dates import month_start, year_month
from fieldtally.functions.numbers import total
from fieldtally.functions.selections import (
    Period,
    is_dated,
    is_located,
    is_research,
    is_scored,
)
from fieldtally.plans.shared import with_species_id
from fieldtally.presets import AREA_SCALES, SITE_SIZE
from fieldtally.sources.store import Store
from fieldtally.sources.tables import Source, open_tables

# HyperLogLog sketches have 2 ** bits registers; the typical error is 0.6% at 15 bits and 1.1% at 13.
OBSERVER_SKETCH_BITS = 15
SPECIES_SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _build_hll_sketches(
    df: DataFrame, keys: Sequence[Column], value_col: str, bits: int
) -> DataFrame:
    """Build an HLL sketch of ``value_col`` per key. Partial aggregation means only sketches are shuffled."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg(value_col, bits).alias("sketch"),
    )


def _merge_sketches(output_col: str) -> list[Column]:
    return [
        total("sightings").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col),
    ]


def estimate_active_observers(monthly_sketches: DataFrame, period: Period) -> DataFrame:
    """Return a single-row estimate of active observers across the stored months that start within the period."""
    return monthly_sketches.filter(period.contains("month")).agg(
        *_merge_sketches("active_observers")
    )


def approx_active_observers(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Estimate active observers per month, per year and overall. Publishes the ``observer_sketches`` table."""
    sightings = open_tables(spark, source)["sightings"].filter(
        is_dated() & F.col("observer_id").isNotNull()
    )
    monthly = _build_hll_sketches(
        sightings, [month_start().alias("month")], "observer_id", OBSERVER_SKETCH_BITS
    )
    stored = (
        Store.at(spark, store_dir)
        .publish("observer_sketches", monthly)
        .withColumn("month", year_month("month"))
    )
    periods = stored.withColumn(
        "period", F.expr("explode(array(month, left(month, length(month) - 3), 'all'))")
    )
    return periods.groupBy("period").agg(*_merge_sketches("active_observers"))


def approx_cell_richness(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    scales: Sequence[float] = AREA_SCALES,
) -> DataFrame:
    """Estimate research-grade species richness across all taxa per cell and scale. Publishes ``species_sketches``."""
    tables = open_tables(spark, source)
    sightings = with_species_id(
        tables["sightings"].filter(is_located() & is_research()), tables, "inner"
    )
    site_sketches = _build_hll_sketches(
        sightings, grid.node(SITE_SIZE), "species_id", SPECIES_SKETCH_BITS
    )
    stored = Store.at(spark, store_dir).publish(
        "species_sketches",
        site_sketches.select(*grid.node_degrees(SITE_SIZE), "sightings", "sketch"),
    )
    return (
        stored.select(*grid.node_indices(SITE_SIZE), "sightings", "sketch")
        .select(grid.coarser_nodes(SITE_SIZE, scales), "sightings", "sketch")
        .groupBy("scale_deg", "row", "col")
        .agg(*_merge_sketches("species"))
        .select("scale_deg", *grid.node_degrees("scale_deg"), "sightings", "species")
    )


def approx_score_quantiles(
    spark: SparkSession,
    source: Source,
    quantiles: Sequence[float] = (0.5, 0.9, 0.95, 0.99),
) -> DataFrame:
    """Estimate anomaly score quantiles per quality grade, to help choose a threshold."""
    per_grade = (
        open_tables(spark, source)["sightings"]
        .filter(is_scored())
        .groupBy("quality_grade")
        .agg(
            F.count("*").alias("scored"),
            F.percentile_approx(
                "anomaly_score", list(quantiles), QUANTILE_ACCURACY
            ).alias("scores"),
        )
    )
    labels = F.lit([Decimal(str(quantile)) for quantile in quantiles]).cast(
        "array<decimal(3,2)>"
    )
    exploded = per_grade.select(
        "quality_grade", "scored", F.posexplode("scores").alias("place", "score")
    )
    return exploded.select(
        "quality_grade", F.get(labels, "place").alias("quantile"), "scored", "score"
    )
