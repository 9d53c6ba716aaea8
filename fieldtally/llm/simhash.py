"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees."""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import to_list_array
from fieldtally.llm.bk_trees import Forest
from fieldtally.llm.components import connected_components, union_roots
from fieldtally.llm.execution import (
    Batches,
    repartition_if_small,
    select_id_and_text,
    map_batches,
    prepare_workers,
    store_step,
    sanitized_text,
)
from fieldtally.operators.joins import lookup
from fieldtally.operators.sizing import fits_broadcast, spread

SEED = 42
_SHINGLES_AT_ONCE = 2**16
_FORESTS = "shard long, part long, bucket array<long>, fingerprint array<long>, edge array<long>"


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLES_AT_ONCE]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(SEED),
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 hashes of the word shingles."""

    @F.arrow_udf("long")
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content, shingle_words) for content in texts.to_pylist()],
            pa.int64(),
        )

    return compute_simhashes(text.cast("binary"))


def _bucket_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``max_distance`` are equal under at least one mask."""
    n_blocks = max_distance + shared_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(block_masks, shared_blocks)
    ]


def _build_forests(batches: Batches) -> Batches:
    for batch in batches:
        for row_idx, members in enumerate(batch["members"]):
            forest = Forest.grow(
                *(field.to_numpy() for field in members.values.flatten())
            )
            columns = {
                name: to_list_array(values, np.array([len(values)]))
                for name, values in forest._asdict().items()
            }
            yield pa.record_batch(
                {key: batch[key].slice(row_idx, 1) for key in ("shard", "part")}
                | columns
            )


def _build_shard_forests(
    classes: DataFrame, masks: list[int], shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the forests (one per row, up to about ``shard_size`` nodes) and the skewed shards split into parts."""
    # Hashes do not compress, so recompute the bucket after the shuffle instead of shuffling it.
    bucket = F.expr("xxhash64(mask, fingerprint & mask)")
    n_shards = max(1, math.ceil(2 * classes.count() * len(masks) / shard_size))
    entries = classes.withColumn("mask", F.explode(F.lit(masks)))
    entries = entries.withColumn("shard", F.pmod(bucket, F.lit(n_shards)))
    skewed_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / shard_size).alias("parts"))
        .filter("parts > 1")
    )
    skewed_shards = store_step(skewed_shards, "crowded-shards")
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    entries = lookup(entries, skewed_shards, "shard", "left").select(
        "fingerprint", "shard", salt.alias("part"), "mask"
    )
    members = F.sort_array(
        F.collect_list(F.struct(bucket.alias("bucket"), "fingerprint"))
    )
    by_part = spread(entries, "shard", "part").groupBy("shard", "part")
    return (
        store_step(
            map_batches(
                by_part.agg(members.alias("members")), _build_forests, _FORESTS
            ),
            "bk-forests",
        ),
        skewed_shards,
    )


def _pair_forests(forests: DataFrame, skewed_shards: DataFrame) -> DataFrame:
    """Pair each forest (``probes``) with itself and with every earlier part of the same shard (``trees``)."""
    probes = forests.select(
        "shard",
        F.col("part").alias("probe_part"),
        F.struct(*Forest._fields).alias("probes"),
    )
    trees = forests.select("shard", "part", F.struct(*Forest._fields).alias("trees"))
    if fits_broadcast(forests):
        return (
            probes.join(F.broadcast(trees), "shard")
            .filter("probe_part >= part")
            .select("probes", "trees")
        )
    skewed_shard_trees = lookup(trees, skewed_shards, "shard", "left_semi")
    cross_part_pairs = probes.filter("probe_part > 0").join(
        skewed_shard_trees.hint("merge"), "shard"
    )
    cross_part_pairs = spread(
        cross_part_pairs.filter("probe_part > part"), "shard", "probe_part", "part"
    )
    return trees.selectExpr("trees AS probes", "trees").unionByName(
        cross_part_pairs.select("probes", "trees")
    )


def link_fingerprints(
    classes: DataFrame, max_distance: int, shared_blocks: int, shard_size: int
) -> DataFrame:
    """Return edges (``high``, ``low``) that transitively connect all distinct fingerprints within ``max_distance``.

    Each shard's trees are compared with every part of that shard, using a broadcast join if all trees fit the
    session's threshold. Otherwise each forest is searched in its own partition, and only multi-part shards are
    shuffled. A search returns a spanning forest of its matches rather than every matching pair, so the number of
    edges is proportional to the size of a near-duplicate cluster.
    """

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            for pair in zip(batch["probes"], batch["trees"]):
                probes, trees = (
                    Forest(*(side[name].values.to_numpy() for name in Forest._fields))
                    for side in pair
                )
                fingerprints, inverse = np.unique(
                    np.append(probes.fingerprint, trees.fingerprint),
                    return_inverse=True,
                )
                roots = np.arange(len(fingerprints))
                for probe_idx, node_idx in trees.within(
                    probes.bucket, probes.fingerprint, max_distance
                ):
                    union_roots(
                        roots,
                        inverse[probe_idx],
                        inverse[len(probes.bucket) + node_idx],
                    )
                non_root = fingerprints != fingerprints[roots]
                yield pa.record_batch(
                    {
                        "high": fingerprints[non_root],
                        "low": fingerprints[roots[non_root]],
                    }
                )

    forests, skewed_shards = _build_shard_forests(
        classes, _bucket_masks(max_distance, shared_blocks), shard_size
    )
    return map_batches(
        _pair_forests(forests, skewed_shards), find_edges, "high long, low long"
    )


def _assign_component_ids(
    fingerprints: DataFrame,
    max_distance: int,
    shared_blocks: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Add ``component_id`` and a non-null ``root`` to materialised rows of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= 64 - shared_blocks:
        raise ValueError(
            "max_distance must leave at least shared_blocks bits in common"
        )
    classes = store_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-classes",
    )
    edges = link_fingerprints(
        classes.select("fingerprint"), max_distance, shared_blocks, shard_size
    )
    roots = connected_components(edges)
    class_roots = classes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    class_roots = store_step(
        class_roots.withColumn("root", F.coalesce("root", "fingerprint")), "class-roots"
    )
    component_ids = store_step(
        class_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "component-names",
    )
    return lookup(
        fingerprints,
        lookup(class_roots.drop("first_id"), component_ids, "root"),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shared_blocks: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``. Words are
    split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle counts as one shingle; null or
    blank texts have fingerprint 0. Duplicate rows each produce an output row. Matching uses only the text, not the
    id; ``component_id`` is null if all ids in the component are null. Other columns are ignored.

    ``shared_blocks`` and ``shard_size`` do not affect the result. Fingerprints share a tree if they agree on
    ``shared_blocks`` of ``max_distance + shared_blocks`` bit blocks, so a higher value gives more, smaller trees.
    """
    prepare_workers(docs.sparkSession)
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = store_step(
        select_id_and_text(repartition_if_small(docs)).select(
            "doc_id", fingerprint_col
        ),
        "fingerprints",
    )
    return _assign_component_ids(
        fingerprints, max_distance, shared_blocks, shard_size
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the text, then by a hash
    of the whole row, so exact duplicates are also reduced to one row.
    """
    prepare_workers(docs.sparkSession)
    row_key = F.struct(
        F.col("doc_id").isNull(),
        F.col("doc_id").cast("long"),
        F.xxhash64(sanitized_text()),
    )
    row_key = row_key.cast("struct<no_id: boolean, doc_id: long, version: long>").alias(
        "identity"
    )
    fingerprints = docs.select(
        row_key, fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    )
    fingerprints = fingerprints.groupBy("identity", "fingerprint").agg(
        F.count("*").alias("repeats")
    )
    fingerprints = store_step(
        fingerprints.withColumn("doc_id", F.col("identity.doc_id")), "fingerprints"
    )
    canonical_keys = (
        _assign_component_ids(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min(F.struct("identity", "repeats")).alias("first"))
    )
    canonical_keys = store_step(canonical_keys.select("first.*"), "survivors")
    keyed_rows = docs.select(row_key, F.struct("*").alias("row"))
    unique_rows = keyed_rows.join(
        canonical_keys.filter("repeats = 1").hint("shuffle_hash"),
        "identity",
        "left_semi",
    )
    duplicate_rows = lookup(
        keyed_rows,
        store_step(canonical_keys.filter("repeats > 1"), "repeated-survivors"),
        "identity",
        "left_semi",
    )
    deduplicated_rows = duplicate_rows.groupBy("identity").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")
