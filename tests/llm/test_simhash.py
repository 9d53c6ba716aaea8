import random
import re

import numpy as np
import pytest
import xxhash

from fieldtally.llm import simhash
from fieldtally.llm.bk_trees import Forest
from fieldtally.llm.components import connected_components
from fieldtally.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from fieldtally.operators import sizing
from fieldtally.sources.scratch import materialize
from tests.brute_force import find_connected_components
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    random_sentence,
    sorted_rows,
    split_words,
)


def _compute_simhash(text: str | None) -> int:
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def _find_connected_components(rows: list[tuple]) -> list[list[tuple]]:
    fingerprints = {text: _compute_simhash(text) for _, text, *_ in rows}
    groups = find_connected_components(
        set(fingerprints.values()), lambda a, b: (a ^ b).bit_count() <= 4
    )
    return [
        [
            (doc_id, fingerprints[text])
            for doc_id, text, *_ in rows
            if fingerprints[text] in group
        ]
        for group in groups
    ]


def _min_doc_id(component: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in component if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [prose(rng, 8) for _ in range(30)]
    near_duplicates = [
        apply_random_edits(rng, rng.choice(originals[:3]), rng.randint(0, 5))
        for _ in range(150)
    ]
    return (
        numbered([*near_duplicates, *originals, random_sentence(rng, 70_000)])
        + EDGE_CASE_ROWS
    )


def test_groups_match_brute_force(any_spark, rows):
    expected = [
        (*member, _min_doc_id(component))
        for component in _find_connected_components(rows)
        for member in component
    ]
    actual = near_duplicate_groups(documents(any_spark, rows), shard_size=16).collect()
    assert sorted_rows(
        (doc_id, signed % 2**64, group) for doc_id, signed, group in actual
    ) == sorted_rows(expected)
    assert 30 < len({row.component_id for row in actual}) < 120


def test_keeps_only_first_row_per_group_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    deduped_rows = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=repr) == sorted(
        map(_min_doc_id, _find_connected_components(rows)), key=repr
    )
    assert set(deduped_rows) <= set(docs.collect())


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.unique(
        np.random.default_rng(radius).integers(-(2**12), 2**12, 400)
    )
    buckets = fingerprints % 3
    forest = Forest.grow(buckets, fingerprints)
    hits = forest.within(buckets, fingerprints, radius)
    actual = [
        pair
        for probe, node in hits
        for pair in zip(fingerprints[probe], forest.fingerprint[node])
    ]
    pairs_in_radius = [
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(actual) == [(a, b) for a, b in pairs_in_radius if a % 3 == b % 3]


def test_edge_count_is_linear_in_near_duplicate_cluster_size(spark):
    cluster = [(1 << low | 1 << high,) for high in range(40) for low in range(high)]
    edges = link_fingerprints(
        spark.createDataFrame(cluster, "fingerprint long"), 4, 2, 4096
    )
    assert len(cluster) - 1 <= edges.count() <= 15 * len(cluster)


def test_forests_of_unskewed_shards_are_not_shuffled(any_spark, monkeypatch):
    outputs, spread = [], simhash.spread
    monkeypatch.setattr(
        simhash, "spread", lambda *args: outputs.append(spread(*args)) or outputs[-1]
    )
    rng = random.Random(4)
    pairs = {(even + 1, even) for even in (2 * rng.getrandbits(62) for _ in range(200))}
    fingerprints = any_spark.createDataFrame(
        [(value,) for pair in pairs for value in pair], "fingerprint long"
    )
    assert (
        set(map(tuple, link_fingerprints(fingerprints, 4, 2, 1024).collect())) == pairs
    )
    assert sum(df.count() for df in outputs if "trees" in df.columns) == 0


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of each materialized step, keyed by its purpose."""
    plans, store_step = {}, simhash.store_step

    def store_step_spy(df, purpose):
        plans[purpose] = get_query_plan(df)
        return store_step(df, purpose)

    monkeypatch.setattr(simhash, "store_step", store_step_spy)
    return plans


def test_skips_repartition_when_input_files_provide_enough_parallelism(
    spark, rows, plans, monkeypatch
):
    docs = materialize(documents(spark, rows), "documents")
    monkeypatch.setattr(sizing, "_LEAST_BYTES_PER_TASK", 1)
    bytes_per_core = (
        sizing.estimated_bytes(docs) // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(sizing, "_THIN_BYTES_PER_CORE", bytes_per_core)
    near_duplicate_groups(docs)
    assert "RoundRobin" not in plans["fingerprints"]


def test_buckets_are_computed_after_the_shuffle(spark, plans):
    link_fingerprints(spark.range(9).toDF("fingerprint"), 4, 2, 4096)
    (exchange_input,) = re.findall(r"\) Exchange\nInput.*", plans["bk-forests"])
    assert "fingerprint" in exchange_input and "bucket" not in exchange_input


@pytest.mark.parametrize(
    ("given", "shard_size"), [(EDGE_CASE_ROWS, 1), (EDGE_CASE_ROWS, 4096), ([], 4096)]
)
def test_handles_nulls_duplicates_and_empty_input_regardless_of_shard_size(
    shuffling_spark, given, shard_size
):
    expected = [
        (*member, _min_doc_id(component))
        for component in _find_connected_components(given)
        for member in component
    ]
    actual = near_duplicate_groups(
        documents(shuffling_spark, given), shard_size=shard_size
    ).collect()
    assert sorted_rows(
        (doc_id, signed % 2**64, group) for doc_id, signed, group in actual
    ) == sorted_rows(expected)


def test_long_chain_forms_one_component(spark):
    path = random.Random(2).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)]
    roots = connected_components(spark.createDataFrame(edges, "high long, low long"))
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 24)] + [
        (101, 100)
    ]
