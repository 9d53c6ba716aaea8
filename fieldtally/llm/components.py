"""Connected components of an edge list, each identified by its smallest node."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.execution import store_step
from fieldtally.operators.joins import lookup


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find in place. ``roots`` maps each index to its smallest connected index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the smallest node in the component.

    Edges must satisfy ``high`` > ``low``. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star. The edge count never grows, and a node's neighbours are aggregated but never collected.
    """
    while True:
        edges = store_step(edges.distinct(), "links")
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = adjacency.groupBy("node").agg(
            F.min(F.least("node", "other")).alias("least"), F.count("*").alias("degree")
        )
        nodes = store_step(
            nodes.filter("least < node AND degree > 1").drop("degree"), "inner-nodes"
        )
        if nodes.isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        large_star = lookup(
            edges, nodes.withColumnRenamed("node", "low"), "low", "left"
        )
        large_star = large_star.selectExpr("high", "coalesce(least, low) AS low")
        # Nodes with many smaller neighbours can skew this join; adaptive query execution splits those partitions.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        edges = large_star.join(min_neighbours, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
