"""Run a greedy beam search over a nearest-neighbour graph and measure its recall against brute-force search."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.execution import prepare_workers
from fieldtally.llm.neighbour_graph import SLOT_BITS, as_matrix, select_valid_vectors
from fieldtally.operators.ranking import top_rows
from fieldtally.operators.sizing import spread

# Maximum queries per block (searched against one shard in one task), and the minimum when splitting for idle cores.
_BLOCK_QUERIES, _LEAST_BLOCK_QUERIES = 8192, 128
# Total vector components per query batch, and the number of nodes expanded per query in each search step.
_COMPONENTS_AT_ONCE, _NODES_PER_STEP = 2048, 16
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a query matrix, a shard's vectors and its adjacency list, and returns each query's top candidate slots.
SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _adjacency(neighbours: pa.Array) -> np.ndarray:
    """List each slot's neighbours and up to as many top-ranked reverse neighbours, padded with self-loops."""
    lengths = neighbours.value_lengths().to_numpy()
    target_ids, source = arrays.flatten(neighbours)
    target = target_ids.to_numpy() & (2**SLOT_BITS - 1)
    rank = arrays.places(lengths)
    degree = lengths.max()
    adjacency = np.repeat(np.arange(len(lengths))[:, None], 2 * degree, axis=1)
    adjacency[source, rank] = target
    order = np.lexsort((rank, target))
    reverse_rank = arrays.places(np.bincount(target))
    within_degree = reverse_rank < degree
    adjacency[target[order][within_degree], degree + reverse_rank[within_degree]] = (
        source[order][within_degree]
    )
    return adjacency


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _beam_search(
    queries: np.ndarray, vectors: np.ndarray, adjacency: np.ndarray, beam: int
) -> np.ndarray:
    """Keep the top ``beam`` candidates per query, expanding the best unvisited ones until all have been visited."""
    candidates = np.tile(np.arange(min(beam, len(vectors))), (len(queries), 1))
    scores, unvisited = queries @ vectors[:beam].T, np.ones(candidates.shape, bool)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, :beam] = True
    while unvisited.any():
        frontier = _top_k_indices(
            np.where(unvisited, np.nan_to_num(scores), -np.inf), _NODES_PER_STEP
        )
        query_idx, frontier_idx = np.nonzero(np.take_along_axis(unvisited, frontier, 1))
        unvisited[query_idx, frontier[query_idx, frontier_idx]] = False
        reached = (
            query_idx[:, None] * len(vectors)
            + adjacency[candidates[query_idx, frontier[query_idx, frontier_idx]]]
        ).ravel()
        query_idx, slots = np.divmod(
            arrays.sorted_distinct(reached[~seen.take(reached)]), len(vectors)
        )
        seen[query_idx, slots] = True
        counts = np.bincount(query_idx, minlength=len(queries))
        is_new = np.arange(counts.max()) < counts[:, None]
        new_candidates = np.zeros(is_new.shape, np.int64)
        new_candidates[is_new] = slots
        new_scores = np.where(
            is_new, (vectors[new_candidates] @ queries[:, :, None])[:, :, 0], -np.inf
        )
        merged = [
            np.hstack(pair)
            for pair in (
                (candidates, new_candidates),
                (scores, new_scores),
                (unvisited, is_new),
            )
        ]
        top_idx = _top_k_indices(merged[1], candidates.shape[1])
        candidates, scores, unvisited = (
            np.take_along_axis(matrix, top_idx, 1) for matrix in merged
        )
    return candidates


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, search_fn: SearchFunction
) -> pa.Table:
    """Search one shard for each query in a block, taking the top ``k + 1`` nodes to allow for a self-match."""
    if not len(query_block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    nodes = shard.sort_by("node").combine_chunks().to_batches()[0]
    dimensions = pc.max(nodes["vector"].value_lengths()).as_py()
    vectors = as_matrix(nodes["vector"], dimensions)
    adjacency = _adjacency(nodes["neighbours"])
    ids = pc.list_slice(nodes["ids"], 0, k + 1)
    first_id = pc.list_element(nodes["ids"], 0).to_numpy()
    results = []
    for batch in query_block.combine_chunks().to_batches(
        max(1, _COMPONENTS_AT_ONCE // dimensions)
    ):
        queries = as_matrix(batch["vector"], dimensions)
        slots = search_fn(queries, vectors, adjacency)
        # Sum sequentially so that identical vectors get identical scores in every shard.
        scores = np.cumsum(vectors[slots] * queries[:, None, :], axis=2)[:, :, -1]
        top_idx = np.lexsort((first_id[slots], -scores))[:, : k + 1]
        vec_ids, hit_idx = arrays.flatten(
            ids.take(np.take_along_axis(slots, top_idx, 1).ravel())
        )
        hit_scores = np.take_along_axis(scores, top_idx, 1).ravel()[hit_idx]
        results.append(
            pa.record_batch(
                [
                    batch["vec_id"].take(hit_idx // top_idx.shape[1]),
                    vec_ids,
                    hit_scores,
                ],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)


def _search(
    graph: DataFrame, queries: DataFrame, k: int, search_fn: SearchFunction
) -> DataFrame:
    """Search every shard with every query block and return the top ``k`` results per query."""

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, search_fn)

    def explode_range(stop: int) -> Column:
        return F.expr(f"explode(sequence(0L, {stop - 1}L))")

    prepare_workers(graph.sparkSession)
    valid_queries = select_valid_vectors(queries).distinct()
    num_queries = valid_queries.count()
    num_shards = (graph.select(F.max("shard")).first()[0] or 0) + 1
    target_blocks = math.ceil(
        2 * graph.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    num_blocks = max(
        1,
        math.ceil(num_queries / _BLOCK_QUERIES),
        min(target_blocks, num_queries // _LEAST_BLOCK_QUERIES),
    )
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
    )
    query_groups, graph_groups = (
        spread(df, "shard", "block").groupBy("shard", "block")
        for df in (
            valid_queries.withColumn("shard", explode_range(num_shards)),
            graph.withColumn("block", explode_range(num_blocks)),
        )
    )
    results = query_groups.cogroup(graph_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_rows(
        results.filter("vec_id != query_id"),
        [F.desc("score"), "vec_id"],
        k,
        ["query_id"],
    )
    return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def search_graph(
    graph: DataFrame, queries: DataFrame, k: int = 20, beam: int = 320
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` largest inner products found per query.

    ``graph`` comes from ``build_graph``; ``queries`` needs ``vec_id`` and ``embedding``. A wider ``beam`` raises recall.
    Scores are exact, in double precision, with ties broken by the smaller id. Self-matches are excluded, and all other
    rows are returned if there are fewer than ``k``. Both inputs skip rows with a null id, and vectors that are null,
    empty, zero or contain a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count
    once, and different queries with the same id share one result list. Other columns are ignored.
    """
    return _search(
        graph,
        queries,
        k,
        lambda query_matrix, vectors, adjacency: _beam_search(
            query_matrix, vectors, adjacency, max(beam, k + 1)
        ),
    )


def measure_recall(
    graph: DataFrame, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Compute recall@k: the fraction of the true ``k`` nearest neighbours (by brute force) present in ``results``."""
    ground_truth = _search(
        graph,
        queries,
        k,
        lambda query_matrix, vectors, _: _top_k_indices(
            query_matrix @ vectors.T, 4 * (k + 1)
        ),
    )
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit").distinct(),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1.0D)").first()[0]
