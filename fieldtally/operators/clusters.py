"""Connected components of grid nodes.

The grid is partitioned into tiles that overlap by one step, and each tile is labelled independently. Only
components that cross a tile boundary then need merging, which takes a few iterations over a much smaller graph.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup
from fieldtally.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_STEPS = 100


def _label_tile(nodes: pd.DataFrame) -> pd.DataFrame:
    """Set each node's ``label`` to the smallest id in its connected component within the tile."""
    positions = list(zip(nodes["row"].tolist(), nodes["tile_x"].tolist()))
    unvisited = set(positions)
    component_by_position = {}
    while unvisited:
        frontier = [unvisited.pop()]
        component_id = len(component_by_position)
        while frontier:
            y, x = frontier.pop()
            component_by_position[y, x] = component_id
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            frontier += neighbours
    components = pd.Series(
        [component_by_position[position] for position in positions], index=nodes.index
    )
    return nodes.assign(label=nodes["node_id"].groupby(components).transform("min"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root with only incoming edges, or a leaf with one edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS bent"))
        .where("bent")
        .isEmpty()
    )


def _contract_links(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` with its smallest parent, then link each node and its parents to their minimum."""
    min_by_low = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    rewired = lookup(edges, min_by_low, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    min_by_high = rewired.groupBy("high").agg(F.min("low").alias("lowest"))
    sibling_edges = lookup(rewired, min_by_high, "high").select("low", "lowest")
    return sibling_edges.union(min_by_high).toDF("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire ``high``-to-``low`` edges until each node points directly to the smallest id in its component.

    Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). In practice the number of iterations is logarithmic in the length of the longest path.
    """
    edges = edges.where("high != low").distinct()
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_links(edges).where("high != low").distinct(), "links"
        )
    return edges


def label_adjacent_nodes(
    nodes: DataFrame, grid_width: int, tile_steps: int = TILE_STEPS
) -> DataFrame:
    """Add a ``cluster_id`` that identifies each node's connected component.

    Nodes are distinct pairs of ``row`` and ``col``. They are adjacent if both differ by at most one, with columns
    wrapping modulo ``grid_width``, so components connect diagonally and across the antimeridian.
    """

    def explode_overlapping_tiles(tile_template: str) -> str:
        return f"explode(array_distinct(array({tile_template.format(0)}, {tile_template.format(1)})))"

    tile_steps = min(tile_steps, grid_width // 2)
    tile_row = f"floor((row - {{}}) / {tile_steps})"
    tile_col = f"(pmod(col - {{}}, {grid_width}) div {tile_steps})"
    tiled = (
        nodes.selectExpr("*", "shiftleft(bigint(row), 32) + col AS node_id")
        .selectExpr("*", f"{explode_overlapping_tiles(tile_row)} AS tile_row")
        .selectExpr("*", f"{explode_overlapping_tiles(tile_col)} AS tile_col")
        .selectExpr(
            "*",
            f"pmod(col - tile_col * {tile_steps}, {grid_width}) AS tile_x",
            "node_id AS label",
        )
    )
    labelled = materialize(
        tiled.groupBy("tile_row", "tile_col")
        .applyInPandas(_label_tile, tiled.schema)
        .groupBy(nodes.columns)
        .agg(F.min("label").alias("label"), F.collect_set("label").alias("labels")),
        "tile-labels",
    )
    components = connected_components(
        labelled.selectExpr("explode(labels) AS high", "label AS low")
    )
    clustered = lookup(
        labelled, components.withColumnRenamed("high", "label"), "label", "left"
    )
    return clustered.select(
        *nodes.columns, F.coalesce("low", "label").alias("cluster_id")
    )
