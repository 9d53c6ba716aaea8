"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011), using iterative Spark joins.

Rows are hash-partitioned into shards, and edges never cross shards. This bounds each node's in-degree and out-degree,
lets a task search a shard in memory, and keeps recall independent of the row count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.execution import Batches, map_batches, store_step
from fieldtally.operators.ranking import top_rows

# A node id holds its slot (zero-based, in random order) in this many low bits and its shard in the high bits.
SLOT_BITS = 32
# Maximum number of candidates proposed to a node from each neighbourhood it belongs to.
_PROPOSALS = 6
# NN-descent stops once the fraction of new edges is at or below this value.
_CONVERGENCE_THRESHOLD = 0.05
_LINKS_SCHEMA = "node long, neighbours array<long>, scores array<double>"


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    is_float32 = dict(df.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite_sql = (
        "forall(vector, part -> part IS NOT NULL AND abs(part) < double('inf'))"
    )
    vectors = df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(vector, part -> part != 0)"
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncated or zero-padded to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _build_nodes(vectors: DataFrame, num_shards: int) -> DataFrame:
    """Build one node per distinct vector in each shard, collecting its row ids in ``ids``."""
    sharded = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_shards))
    )
    nodes = sharded.groupBy("shard", "vector").agg(
        F.sort_array(F.collect_set("vec_id")).alias("ids")
    )
    slot_sql = (
        "row_number() OVER (PARTITION BY shard ORDER BY xxhash64(vector), ids) - 1"
    )
    return nodes.selectExpr(
        "*",
        f"shiftleft(shard, {SLOT_BITS}) + {slot_sql} AS node",
        "count(*) OVER (PARTITION BY shard) AS peers",
    )


def _random_links(nodes: DataFrame, degree: int) -> DataFrame:
    sample_sql = f"transform(sequence(1, {degree}), at -> shiftleft(shard, {SLOT_BITS}) + pmod(xxhash64(node, at), peers))"
    links = nodes.selectExpr(
        "node", f"array_except({sample_sql}, array(node)) AS neighbours"
    )
    return links.selectExpr(
        "*",
        "array_repeat(double('-inf'), size(neighbours)) AS scores",
        "array_repeat(true, size(neighbours)) AS fresh",
    )


def _neighbourhoods(
    nodes: DataFrame, links: DataFrame, degree: int, round_no: int
) -> DataFrame:
    """For each ``pivot``, return the node itself, its neighbours and sampled reverse neighbours, with their vectors."""
    edges = links.select(
        "node",
        F.inline(F.arrays_zip("neighbours", "fresh")).alias("neighbour", "fresh"),
    )
    reverse_edges = top_rows(
        edges, [F.xxhash64("node", "neighbour", F.lit(round_no))], degree, ["neighbour"]
    )
    members = (
        edges.selectExpr("node AS pivot", "neighbour AS node", "fresh")
        .unionByName(reverse_edges.selectExpr("neighbour AS pivot", "node", "fresh"))
        .unionByName(links.selectExpr("node AS pivot", "node", "false AS fresh"))
    )
    score_cutoffs = links.selectExpr(
        "node", f"coalesce(get(scores, {degree - 1}), double('-inf')) AS bar"
    )
    node_attributes = nodes.select("node", "vector").join(score_cutoffs, "node")
    joined = members.join(node_attributes.hint("shuffle_hash"), "node")
    return joined.repartition("pivot").sortWithinPartitions("pivot", "node")


def _propose_candidates(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    """Run the local join in each neighbourhood, skipping pairs already compared or not above the score cutoff."""
    sizes = arrays.run_lengths(batch["pivot"].to_numpy())
    member_mask = np.arange(max(sizes.max(), _PROPOSALS)) < sizes[:, None]

    def pad(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(member_mask.shape + values.shape[1:], values.dtype)
        padded[member_mask] = values
        return padded

    node_ids, is_new, cutoffs = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("node", "fresh", "bar")
    )
    vectors = pad(as_matrix(batch["vector"], dimensions))
    pivot_idx = np.repeat(np.arange(len(sizes)), sizes)
    is_first = arrays.run_starts(node_ids) | arrays.run_starts(pivot_idx)
    scores = (vectors @ vectors.mT)[member_mask]
    candidates = pad(node_ids)[pivot_idx]
    is_new_pair = (
        pad(is_first)[pivot_idx]
        & (candidates != node_ids[:, None])
        & (pad(is_new)[pivot_idx] | is_new[:, None])
    )
    scores[~(is_new_pair & is_first[:, None] & (scores > cutoffs[:, None]))] = -np.inf
    top_idx = np.argpartition(scores, -_PROPOSALS, axis=1)[:, -_PROPOSALS:]
    scores = np.take_along_axis(scores, top_idx, 1)
    candidates = np.take_along_axis(candidates, top_idx, 1)
    is_valid = scores > -np.inf
    counts = is_valid.sum(axis=1)
    list_cols = {
        "neighbours": arrays.to_list_array(candidates[is_valid], counts),
        "scores": arrays.to_list_array(scores[is_valid], counts),
    }
    return pa.record_batch({"node": node_ids} | list_cols).filter(counts > 0)


def _keep_top_neighbours(batch: pa.RecordBatch, degree: int) -> pa.RecordBatch:
    """Keep each node's top ``degree`` distinct neighbours, existing or ``proposed``, and flag the new ones."""
    node_ids = batch["node"].to_numpy()
    neighbours, row_idx = arrays.flatten(batch["neighbours"])
    neighbour_ids = neighbours.to_numpy()
    source_idx = (np.cumsum(arrays.run_starts(node_ids)) - 1)[row_idx]
    edge_keys = source_idx << SLOT_BITS | neighbour_ids & (2**SLOT_BITS - 1)
    order = np.argsort(edge_keys)
    starts = np.flatnonzero(arrays.run_starts(edge_keys[order]))
    scores = np.maximum.reduceat(batch["scores"].flatten().to_numpy()[order], starts)
    is_new = np.logical_and.reduceat(
        batch["proposed"].to_numpy(zero_copy_only=False)[row_idx[order]], starts
    )
    neighbour_ids = neighbour_ids[order[starts]]
    source_idx = source_idx[order[starts]]
    unique_nodes = node_ids[arrays.run_starts(node_ids)]
    counts = np.bincount(source_idx, minlength=len(unique_nodes))
    top_idx = np.lexsort((-scores, source_idx))[arrays.places(counts) < degree]
    columns = {"neighbours": neighbour_ids, "scores": scores, "fresh": is_new}
    list_cols = {
        name: arrays.to_list_array(values[top_idx], np.minimum(counts, degree))
        for name, values in columns.items()
    }
    return pa.record_batch({"node": unique_nodes} | list_cols)


def _run_nn_descent_round(
    nodes: DataFrame, links: DataFrame, degree: int, dimensions: int, round_no: int
) -> DataFrame:
    def propose_candidates(batches: Batches) -> Batches:
        return (
            _propose_candidates(batch, dimensions)
            for batch in arrays.rebatch_by_key(batches, "pivot")
        )

    def keep_top_neighbours(batches: Batches) -> Batches:
        return (
            _keep_top_neighbours(batch, degree)
            for batch in arrays.rebatch_by_key(batches, "node")
        )

    proposals = map_batches(
        _neighbourhoods(nodes, links, degree, round_no),
        propose_candidates,
        _LINKS_SCHEMA,
    )
    candidates = proposals.selectExpr("*", "true AS proposed").union(
        links.drop("fresh").selectExpr("*", "false")
    )
    by_node = candidates.repartition("node").sortWithinPartitions("node")
    return map_batches(
        by_node, keep_top_neighbours, f"{_LINKS_SCHEMA}, fresh array<boolean>"
    )


def build_graph(
    df: DataFrame, degree: int = 20, shard_rows: int = 32_768, max_rounds: int = 4
) -> DataFrame:
    """Build an index of all valid rows: ``shard``, ``node``, ``ids``, ``vector`` and ``neighbours`` (nearest first).

    Every node starts with ``degree`` random neighbours. Each round joins nodes to their neighbours' neighbours, keeps
    the top scorers, and is written to shared storage. The index is a regular table that can be saved and reloaded.
    """
    vectors = select_valid_vectors(df)
    num_vectors, dimensions = vectors.select(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    nodes = store_step(
        _build_nodes(vectors, max(1, math.ceil(num_vectors / shard_rows))).repartition(
            "node"
        ),
        "graph-nodes",
    )
    links = _random_links(nodes, degree)
    for round_no in range(max_rounds if num_vectors else 0):
        observation = Observation()
        metrics = [
            F.expr("sum(size(array_remove(fresh, false))) AS new"),
            F.expr("sum(size(fresh)) AS all"),
        ]
        links = store_step(
            _run_nn_descent_round(nodes, links, degree, dimensions, round_no).observe(
                observation, *metrics
            ),
            "graph-links",
        )
        if observation.get["new"] <= _CONVERGENCE_THRESHOLD * observation.get["all"]:
            break
    return store_step(
        nodes.join(links, "node").select(
            "shard", "node", "ids", "vector", "neighbours"
        ),
        "graph",
    )
