"""Sighting hotspot reports at multiple grid resolutions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.functions.numbers import bucket_index, label_at, median_count
from fieldtally.functions.selections import is_located
from fieldtally.operators.clusters import label_adjacent_nodes
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import count_desc_order, top_rows
from fieldtally.plans.shared import count_by, sum_by
from fieldtally.presets import HOTSPOT_RESOLUTIONS, SITE_SIZE
from fieldtally.sources.tables import Source, open_tables

# Histogram bucket labels for sightings per cell, one per power of ten.
MAGNITUDE_LABELS = ("1-9", "10-99", "100-999", "1K-9.9K", "10K-99K", "100K+")


def grid_counts(sightings: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Count sightings per resolution and occupied grid node.

    Pre-aggregates by the nodes of all resolutions at once, which yields only slightly more groups than
    the finest grid. Only those groups are exploded per resolution, not the individual sightings.
    """
    sizes = dict(enumerate(sorted(set(resolutions))))
    node_cols = [
        column
        for index, size in sizes.items()
        for column in grid.node(size, str(index))
    ]
    node_structs = [
        F.struct(
            grid.grid_size(size),
            F.expr(f"row{index} AS row"),
            F.expr(f"col{index} AS col"),
        )
        for index, size in sizes.items()
    ]
    exploded = count_by(sightings.filter(is_located()), *node_cols).select(
        F.inline(F.array(*node_structs)).alias("resolution", "row", "col"), "sightings"
    )
    counts = sum_by(exploded, "resolution", "row", "col")
    return counts.select("resolution", *grid.node_degrees("resolution"), "sightings")


def hotspot_grid_stats(
    spark: SparkSession,
    source: Source,
    resolutions: Sequence[float] = HOTSPOT_RESOLUTIONS,
) -> DataFrame:
    """Return the occupied cell count, the top cell's count and location, and the median count per resolution."""
    counts = grid_counts(open_tables(spark, source)["sightings"], resolutions)
    coords = "concat_ws(', ', CAST(busiest.node_lat AS DECIMAL(8, 2)), CAST(busiest.node_lon AS DECIMAL(8, 2)))"
    return (
        counts.groupBy("resolution")
        .agg(
            F.count("*").alias("grid_cells"),
            F.expr("min(struct(-sightings AS negated, node_lat, node_lon)) AS busiest"),
            median_count("sightings").alias("median_sightings"),
        )
        .selectExpr(
            "resolution",
            "grid_cells",
            "-busiest.negated AS max_sightings",
            f"{coords} AS location",
            "median_sightings",
        )
    )


def hotspot_ranking(
    spark: SparkSession,
    source: Source,
    resolutions: Sequence[float] = HOTSPOT_RESOLUTIONS,
    limit: int = 10_000,
) -> DataFrame:
    """Return the top nodes by sighting count per resolution. Filter on ``rank_no`` for map markers or a table."""
    counts = grid_counts(open_tables(spark, source)["sightings"], resolutions)
    ranked = top_rows(
        counts,
        count_desc_order("sightings", "node_lat", "node_lon"),
        limit,
        ["resolution"],
    )
    return ranked.select("resolution", "rank_no", "node_lat", "node_lon", "sightings")


def hotspot_distribution(
    spark: SparkSession,
    source: Source,
    resolutions: Sequence[float] = HOTSPOT_RESOLUTIONS,
) -> DataFrame:
    """Return a histogram of sightings per cell for each resolution, bucketed by order of magnitude."""
    counts = grid_counts(open_tables(spark, source)["sightings"], resolutions)
    magnitude = bucket_index(
        "sightings", [10**power for power in range(1, len(MAGNITUDE_LABELS))]
    )
    histogram = count_by(
        counts, "resolution", (magnitude + 1).alias("bucket_no"), name="grid_cells"
    )
    bucket = label_at(F.col("bucket_no") - 1, MAGNITUDE_LABELS).alias("bucket")
    return histogram.select("resolution", "bucket_no", bucket, "grid_cells")


def hotspot_clusters(
    spark: SparkSession,
    source: Source,
    min_sightings: int = 10,
    size: float = SITE_SIZE,
) -> DataFrame:
    """Assign each node with at least ``min_sightings`` to a connected component, identified by its smallest node."""
    counts = count_by(
        open_tables(spark, source)["sightings"].filter(is_located()), *grid.node(size)
    )
    labelled = label_adjacent_nodes(
        counts.filter(F.col("sightings") >= min_sightings), round(360 / size)
    )
    nodes = labelled.select(*grid.node_degrees(size), "sightings", "cluster_id")
    clusters = nodes.groupBy("cluster_id").agg(
        F.expr(
            "min(struct(node_lat AS cluster_lat, node_lon AS cluster_lon)) AS smallest"
        ),
        F.count("*").alias("cluster_nodes"),
        F.sum("sightings").alias("cluster_sightings"),
    )
    return lookup(nodes, clusters, "cluster_id").select(
        "node_lat",
        "node_lon",
        "sightings",
        "smallest.*",
        "cluster_nodes",
        "cluster_sightings",
    )
