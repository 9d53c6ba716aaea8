import random

import pytest

from fieldtally.operators.clusters import connected_components, label_adjacent_nodes
from tests import brute_force

LON_CELL_COUNT = 40


def _group_by_label(labelled_items) -> list[list]:
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, []).append(item)
    return sorted(map(sorted, groups.values()))


def _are_adjacent(first: tuple[int, int], second: tuple[int, int]) -> bool:
    return abs(first[0] - second[0]) <= 1 and (
        first[1] - second[1]
    ) % LON_CELL_COUNT in (0, 1, LON_CELL_COUNT - 1)


@pytest.mark.parametrize(("density", "tile_steps"), [(0.25, 3), (0.4, 7), (0.4, 100)])
def test_adjacent_nodes_share_label_across_tiles_and_antimeridian(
    spark, density, tile_steps
):
    rng = random.Random(tile_steps)
    nodes = [
        (row, col)
        for row in range(-12, 13)
        for col in range(-20, 21)
        if rng.random() < density
    ]
    labelled = label_adjacent_nodes(
        spark.createDataFrame(nodes, "row int, col int"), LON_CELL_COUNT, tile_steps
    ).collect()
    actual = _group_by_label(
        ((node.row, node.col), node.cluster_id) for node in labelled
    )
    assert actual == sorted(
        map(sorted, brute_force.find_connected_components(nodes, _are_adjacent))
    )


def test_long_shuffled_chain_is_labelled_with_min_id(any_spark):
    ids = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])] + [
        (1001, 1000),
        (1002, 1002),
    ]
    roots = connected_components(
        any_spark.createDataFrame(edges, "high bigint, low bigint")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 300)] + [(1001, 1000)]
