import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import line_dedup
from fieldtally.llm.line_dedup import dedup_lines, remove_repeated_lines
from fieldtally.llm.line_sets import build_signatures_native, hashed_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    numbered,
    random_sentence,
    sorted_rows,
    split_words,
)


def _compare_all_pairs(ordered_rows: list, similarity: Fraction) -> list[tuple]:
    seen_word_sets, results = [], {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, words in enumerate(set(split_words(line)) for line in lines):
            if words and any(
                len(words & other) >= similarity * len(words | other)
                for other in seen_word_sets
            ):
                removed.append(line_no)
            seen_word_sets.append(words)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), removed)
    return [results[row] for row in ordered_rows]


def _rows() -> list[tuple]:
    """Build documents with small-vocabulary lines at the threshold, near-duplicate chains and one large cluster."""
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 14))) for _ in range(200)
    ]
    lines += [random_sentence(rng, length) for length in (5, 10, 20, 40, 600)]
    for _ in range(120):
        lines.append(
            apply_random_edits(rng, rng.choice(lines[200:]), rng.randint(0, 4))
        )
    lines += [apply_random_edits(rng, lines[203], 1) for _ in range(80)]
    rng.shuffle(lines)
    rows = numbered(
        ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    )
    return [
        *rows,
        (0, rows[0][1] + "\n\nmore", None, None),
        (None, *rows[1][1:]),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("native", [True, False])
@pytest.mark.parametrize(
    ("session", "similarity"),
    [("spark", "0.8"), ("shuffling_spark", "0.5"), ("spark", "1")],
)
def test_dedup_lines_matches_brute_force(request, session, similarity, native):
    docs = documents(request.getfixturevalue(session), _rows())
    ordered_rows = (
        docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .select("doc_id", "text")
        .collect()
    )
    expected = _compare_all_pairs(list(map(tuple, ordered_rows)), Fraction(similarity))
    assert sorted_rows(
        dedup_lines(docs, float(similarity), native).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("native", [True, False])
def test_removed_lines_still_match_later_lines_and_emptied_documents_are_dropped(
    spark, native
):
    long_line = random_sentence(random.Random(2), 60_000)
    texts = [
        "a b c d\n\nx y",
        "a b c d e\nY X",
        "b c d e\n \ny x x",
        None,
        long_line,
        f"{long_line} more\nend",
    ]
    docs = documents(spark, numbered(texts))
    cleaned = remove_repeated_lines(docs, native=native)
    assert cleaned.dtypes == docs.dtypes
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        0: texts[0],
        1: "Y X",
        3: None,
        4: long_line,
        5: "end",
    }


def test_candidate_pairs_stay_linear_for_large_cluster_starting_with_outlier(
    spark, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    original_verified = line_dedup._verified
    line = random_sentence(rng, 50)
    outlier = " ".join(line.split()[:30])

    def verified_spy(texts, candidates, threshold):
        pair_counts.append(candidates.count())
        return original_verified(texts, candidates, threshold)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    result = dedup_lines(
        documents(
            spark,
            numbered(
                [outlier, *(apply_random_edits(rng, line, 1) for _ in range(2000))]
            ),
        )
    )
    assert result.filter("text != ''").count() == 2 and sum(pair_counts) < 15 * 2000


def test_words_split_on_ascii_whitespace_only(spark):
    whitespace_variants = [f"{space}a{space}b {space}c " for space in " \t\v\f\r"]
    texts = ["a b c", *whitespace_variants, "a\u00a0b c", "a\x1cb c", "  ", " \t", "  "]
    result = dedup_lines(documents(spark, numbered(texts))).filter(
        "size(removed_lines) > 0"
    )
    assert sorted(row.doc_id for row in result.collect()) == [1, 2, 3, 4, 5]


def test_matches_at_exact_threshold_regardless_of_which_line_is_shorter(any_spark):
    texts = []
    for pair, (overlap, *unique_counts) in enumerate(
        [(40, 10, 0), (40, 0, 10), (40, 5, 5), (40, 6, 4), (40, 4, 6), (39, 5, 5)]
    ):
        common = [f"w{pair}-{n}" for n in range(overlap)]
        texts += [
            " ".join(common + [f"w{pair}-{side}-{n}" for n in range(count)])
            for side, count in enumerate(unique_counts)
        ]
    result = dedup_lines(documents(any_spark, numbered(texts))).filter("text = ''")
    assert sorted(row.doc_id for row in result.collect()) == [1, 3, 5, 7, 9]


def test_words_with_partial_hash_collision_stay_distinct(spark):
    words = spark.range(300_000).selectExpr("concat('w', id) AS word")
    hash_buckets = words.groupBy(F.shiftright(F.xxhash64("word"), 32)).agg(
        F.collect_list("word").alias("words")
    )
    first, second = hash_buckets.filter("size(words) = 2").first().words
    texts = [
        first,
        second,
        f"{first} {second}",
        f"{first} {second} a b",
        f"{second} {first} a b c",
    ]
    result = dedup_lines(documents(spark, numbered(texts))).filter("text = ''")
    assert [row.doc_id for row in result.collect()] == [4]


def test_hashed_lines_are_unpersisted_on_error(spark):
    texts = spark.createDataFrame(
        [(1, 1, "a b")], "doc long, version long, text string"
    )
    with pytest.raises(RuntimeError), hashed_lines(texts) as lines:
        assert lines.storageLevel.useDisk
        raise RuntimeError
    assert not lines.storageLevel.useDisk


def test_levels_table_is_not_inlined_in_plan_or_copied_into_rows(spark, capsys):
    with hashed_lines(
        spark.createDataFrame([(1, 1, "a b")], "doc long, version long, text string")
    ) as lines:
        build_signatures_native(lines, Fraction(4, 5)).explain()
    plan = capsys.readouterr().out
    assert 0 < len(plan) < 20_000 and "AS levels" not in plan
