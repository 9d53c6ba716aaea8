import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from fieldtally.llm.mixing import MixConfig, mix_allocation, mix_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, split_words


def _compute_target_sizes(
    sizes: dict, weights: dict, share: Fraction = Fraction(1)
) -> dict:
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        scale = (share * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def _compute_source_sizes(rows: list[tuple]) -> dict:
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["books", "code", "news", "web", None], [1, 6, 3, 20, 4], k=3000
    )
    random_rows = [
        (doc_id, rng.choice([5, 40, 200]) * "word ", "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*random_rows, (5000, 30_000 * "word ", "aa", "almanac"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def allocation(spark, rows):
    return mix_allocation(documents(spark, rows)).collect()


def test_targets_use_weights_in_code_point_order_and_are_capped_at_three_times_source_size(
    rows, allocation
):
    sizes = _compute_source_sizes(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _compute_target_sizes(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    expected = [
        (doc_id, source, len(split_words(text)), sizes[source])
        for doc_id, text, _, source in rows
    ]
    assert sorted_rows(row[:4] for row in allocation) == sorted_rows(expected)
    assert {row.source: row.target for row in allocation} == pytest.approx(targets)


def test_full_copies_plus_sample_approximate_each_source_target(allocation):
    allocated_words = Counter()
    for row in allocation:
        full_copies = row.size and row.target // row.source_size
        assert full_copies <= row.copies <= min(full_copies + bool(row.size), 3)
        allocated_words[row.source, row.target] += row.size * row.copies
    for (source, target), word_count in allocated_words.items():
        # The almanac source has a single document, so rounding can miss the target by half its size.
        assert abs(word_count - target) <= (
            15_000 if source == "almanac" else 0.01 * target
        )


def test_short_documents_are_sampled_less_often_than_long_documents(allocation):
    copies = {
        size: [
            row.copies for row in allocation if (row.source, row.size) == ("web", size)
        ]
        for size in (5, 200)
    }
    assert sum(copies[5]) / len(copies[5]) + 0.05 < sum(copies[200]) / len(copies[200])


def test_mixed_rows_match_allocation_regardless_of_partitioning(
    shuffling_spark, rows, allocation
):
    docs = documents(shuffling_spark, rows[::-1]).repartition(7)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    expected = [
        (row.doc_id, row.source) for row in allocation for _ in range(row.copies)
    ]
    assert sorted_rows(mixed.select("doc_id", "source").collect()) == sorted_rows(
        expected
    )


def test_accepts_weights_by_source_name(spark, rows):
    weights = {"web": 1, None: 3}
    sizes = _compute_source_sizes(rows)
    actual = mix_allocation(
        documents(spark, rows), MixConfig(weights, share=0.25)
    ).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(
        _compute_target_sizes(sizes, Counter(weights), Fraction(1, 4))
    )
    assert {row.source for row in actual if row.copies} == set(weights)


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": (1, -1)}, {"draws": 0}, {"share": -1}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
