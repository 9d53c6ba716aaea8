"""Tests for fuzzy name matching, checked against a brute-force search that scores every pair."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest

from fieldtally.functions.trigrams import padded_words, trigrams
from fieldtally.operators import name_match
from fieldtally.operators.name_match import TrigramSets
from fieldtally.plans.names import taxa_search, taxa_search_batch
from fieldtally.sources.tables import open_tables
from tests.brute_force import similarity, trigram_set
from tests.building import write_tables
from tests.comparing import assert_same_rows, get_query_plan

EDGE_CASE_TEXTS = ["", " ", "?!", "a", "a a", "aaaaaa", "Rana_b×c (L., 1758)"]
EDGE_CASE_TEXTS += ["e\u0301e", "ΟΔΟΣ οδος", "İz", "Éé", "é", "𝒳𝒴 蛙", "a\nb"]


def _random_name(rng: random.Random) -> str:
    """Generate a name from a small alphabet, so that many pairs score right at the similarity threshold."""
    return " ".join(
        "".join(rng.choices("abcdé", k=rng.randint(1, 7)))
        for _ in range(rng.choice([1, 2, 2, 30]))
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [None, *EDGE_CASE_TEXTS, *(_random_name(rng) for _ in range(400))]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    taxa = [{"taxon_id": i, "name": name} for i, name in enumerate(texts)]
    requests = [
        {"request_id": i, "query_text": text, "lim": 999}
        for i, text in enumerate(texts[:150])
    ]
    return write_tables(
        tmp_path_factory.mktemp("names"), taxa=taxa, name_requests=requests
    )


def _rank_by_similarity(
    query: str | None, names: list[str | None], threshold: Fraction
) -> list[tuple[int, float]]:
    query_trigrams = trigram_set(query)
    scored = [
        (similarity(query_trigrams, trigram_set(name)), name, taxon_id)
        for taxon_id, name in enumerate(names)
    ]
    ranked = sorted(
        (-score, name, taxon_id)
        for score, name, taxon_id in scored
        if score >= threshold
    )
    return [(taxon_id, float(-negated_score)) for negated_score, _, taxon_id in ranked]


def test_trigrams_follow_unicode_case_and_word_rules(spark):
    df = spark.createDataFrame([(text,) for text in EDGE_CASE_TEXTS], "text string")
    for text, actual in df.select("text", trigrams(padded_words("text"))).collect():
        assert sorted(actual) == sorted(trigram_set(text))


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(3, 10), Fraction(1)])
def test_batch_search_matches_brute_force(any_spark, folder, texts, threshold):
    expected = [
        (request_id, rank_no, *match)
        for request_id, query in enumerate(texts[:150])
        for rank_no, match in enumerate(
            _rank_by_similarity(query, texts, threshold), start=1
        )
    ]
    actual_df = taxa_search_batch(any_spark, folder, threshold).select(
        "request_id", "rank_no", "taxon_id", "similarity"
    )
    assert sorted(actual_df.collect()) == expected


def test_batch_search_returns_top_matches_up_to_request_limit(spark, folder, texts):
    tables = open_tables(spark, folder)
    requests_df = tables["name_requests"].selectExpr(
        "request_id", "query_text", "int(request_id % 4) AS lim"
    )
    expected = [
        (request_id, rank_no, *match)
        for request_id, query in enumerate(texts[:150])
        for rank_no, match in enumerate(
            _rank_by_similarity(query, texts, Fraction(3, 10))[: request_id % 4],
            start=1,
        )
    ]
    actual_df = taxa_search_batch(
        spark, tables.including({"name_requests": requests_df})
    )
    assert (
        sorted(
            actual_df.select(
                "request_id", "rank_no", "taxon_id", "similarity"
            ).collect()
        )
        == expected
    )


def test_trigram_join_prunes_candidate_pairs(spark, sample_dir):
    tables = open_tables(spark, sample_dir.with_name("sf0.1"))
    trigram_sets = TrigramSets.of(tables["name_requests"], tables["taxa"])
    assert trigram_sets.collisions(Fraction(3, 10)).count() < 1_100_000


def test_trigrams_are_shuffled_once_before_band_replication(shuffling_spark, folder):
    tables = open_tables(shuffling_spark, folder)
    collisions_df = TrigramSets.of(tables["name_requests"], tables["taxa"]).collisions(
        Fraction(3, 10)
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", get_query_plan(collisions_df))
    assert len(exchanges) == 2 and not any("band" in columns for columns in exchanges)


@pytest.mark.parametrize(("queries", "names"), [(200, 1), (1, 200), (60, 60)])
def test_skewed_trigram_is_spread_across_partitions_and_each_pair_joins_once(
    spark, monkeypatch, queries, names
):
    monkeypatch.setattr(name_match, "_LEAST_PIECE_SIZE", 10)
    input_dfs = (
        spark.range(count).selectExpr("id", "7L AS token") for count in (queries, names)
    )
    queries_df, names_df = name_match._repartition_by_token(*input_dfs)
    pairs_df = (
        queries_df.toDF("query", "token")
        .hint("merge")
        .join(names_df.toDF("name", "token"), "token")
    )
    joined_rows = pairs_df.selectExpr(
        "query", "name", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in joined_rows) == list(
        product(range(queries), range(names))
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 2


def test_splitting_skewed_trigrams_preserves_results_for_null_blank_and_duplicate_rows(
    spark, shuffling_spark, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(name_match, "_LEAST_PIECE_SIZE", 10)
    records = [*enumerate(texts[:120]), *enumerate(texts[:30]), (40, texts[130])]
    taxa = [{"taxon_id": record_id, "name": text} for record_id, text in records]
    limits = cycle([None, 0, 1, 999])
    requests = [
        {"request_id": record_id, "query_text": text, "lim": next(limits)}
        for record_id, text in records
    ]
    input_dir = write_tables(tmp_path, taxa=taxa, name_requests=requests)
    expected_df = taxa_search_batch(spark, input_dir)
    assert expected_df.count() > len(requests)
    assert_same_rows(taxa_search_batch(shuffling_spark, input_dir), expected_df)


@pytest.mark.parametrize("query", ["abc dé", "DÉ, abc!", "a", "", "οδοσ", "it's \\ %"])
def test_single_search_returns_top_matches_in_order(spark, folder, texts, query):
    actual = (
        taxa_search(spark, folder, query, limit=7)
        .select("taxon_id", "similarity")
        .collect()
    )
    assert actual == _rank_by_similarity(query, texts, Fraction(3, 10))[:7]


def test_substring_matching_is_opt_in(spark, folder):
    assert taxa_search(spark, folder, "175").collect() == []
    assert [
        row.name for row in taxa_search(spark, folder, "175", substring=True).collect()
    ] == ["Rana_b×c (L., 1758)"]


@pytest.mark.parametrize("threshold", [Fraction(0), Fraction(11, 10)])
def test_rejects_out_of_range_threshold(spark, folder, threshold):
    with pytest.raises(ValueError, match="threshold"):
        taxa_search(spark, folder, threshold=threshold)
