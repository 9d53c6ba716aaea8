import math

import numpy as np
import pytest

from fieldtally.llm.neighbour_graph import build_graph
from fieldtally.llm.neighbour_search import measure_recall, search_graph
from tests.llm.corpus import with_conflicting_columns


def _make_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def _find_nearest_neighbours(vectors: np.ndarray, query: int, k: int) -> list[int]:
    return [
        int(vec_id)
        for vec_id in np.argsort(-(vectors @ vectors[query]), kind="stable")
        if vec_id != query
    ][:k]


def test_recall_is_at_least_90_percent_for_unnormalised_vectors_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24)) * rng.uniform(0.7, 1.3, (4000, 1))
    embeddings = _make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    graph = build_graph(embeddings, shard_rows=2000)
    queries = embeddings.filter("vec_id % 20 = 0")
    assert graph.selectExpr("sum(size(ids))", "count(DISTINCT shard)").first() == (
        4000,
        2,
    )
    result = search_graph(graph, queries, beam=48)
    actual = result.orderBy("query_id", "rank").collect()
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 4000, 20) for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    )
    ground_truth = {
        (query, vec_id)
        for query in range(0, 4000, 20)
        for vec_id in _find_nearest_neighbours(vectors, query, 20)
    }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert recall >= 0.9 and measure_recall(graph, queries, result) == pytest.approx(
        recall
    )


def test_duplicate_vectors_break_ties_by_id_without_reducing_recall(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (900, 8)).astype(float)
    vectors[::3] = 9
    embeddings = _make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = (
        search_graph(build_graph(embeddings), embeddings.filter("vec_id < 30"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in actual] == [
        vec_id
        for query in range(30)
        for vec_id in _find_nearest_neighbours(vectors, query, 20)
    ]


def test_skips_invalid_vectors_and_returns_all_neighbours_for_small_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (11, [3.0]),
        (12, [-1.0, -1.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings = _make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows]
    )
    assert sorted(
        search_graph(build_graph(embeddings, shard_rows=1), embeddings).collect()
    ) == [
        (10, 1, 11, 3),
        (10, 2, 12, -3),
        (11, 1, 10, 3),
        (11, 2, 12, -3),
        (12, 1, 10, -3),
        (12, 2, 11, -3),
    ]
