"""Tests that the generic operators return correct results and that a hot key cannot skew work onto one task."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldtally.operators.changes import apply_changes, diff_tables
from fieldtally.operators.joins import lookup, bloom_prefilter
from fieldtally.operators.ranking import number_rows, top_rows, with_previous_non_null
from fieldtally.operators.sizing import fits_broadcast

NUM_TASKS = 16


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with many shuffle partitions, no automatic broadcast joins, and no AQE to mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(NUM_TASKS))
    return session


def _make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 8 WHEN id % 6 != 1 THEN id % 997 END AS key"
    return spark.range(0, 30_000, 1, 32).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("costly", [False, True])
def test_salted_lookup_matches_plain_join(wide_spark, how, costly):
    df = _make_skewed_df(wide_spark)
    lookup_df = wide_spark.range(0, 1400, 2).selectExpr(
        "int(id % 700) AS key", "id AS value"
    )
    actual_df = lookup(df, lookup_df, "key", how, costly=costly)
    expected_df = df.join(lookup_df, "key", how)
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_salted_lookup_spreads_hot_and_null_keys(wide_spark):
    joined_df = lookup(
        _make_skewed_df(wide_spark),
        wide_spark.range(1000).selectExpr("id AS key", "id AS value"),
        "key",
        "left",
    )
    rows_per_partition = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < 2.2 * sum(rows_per_partition) / NUM_TASKS


def test_fits_broadcast_respects_size_threshold(spark):
    df = spark.range(1000)
    assert fits_broadcast(df)
    assert not fits_broadcast(df, growth=100_000)
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize(
    ("wanted_count", "most_kept"), [(0, 0), (200, 400), (20_000, 30_000)]
)
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_until_saturated(
    spark, wanted_count, most_kept
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            session.range(30_000), session.range(wanted_count), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(wanted_count)) and len(candidate_ids) <= most_kept


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_rows_returns_top_n_per_group(wide_spark, limit):
    df = wide_spark.range(0, 6000, 1, 3).selectExpr("int(id % 5 = 0) AS team", "id")
    expected = [
        (team, row_id, rank_no)
        for team in (0, 1)
        for rank_no, row_id in enumerate(
            [n for n in reversed(range(6000)) if (n % 5 == 0) == team][:limit], start=1
        )
    ]
    assert sorted(top_rows(df, [F.desc("id")], limit, ["team"]).collect()) == sorted(
        expected
    )


def test_row_numbers_are_ordered_and_contiguous_across_partitions(wide_spark):
    df = _make_skewed_df(wide_spark)
    numbered_df, count = number_rows(
        df, [F.desc_nulls_first("key"), "id"], "place", ["id"]
    )
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is not None, -(row.key or 0), row.id)
    )
    assert count == len(sorted_rows)
    assert dict(numbered_df.collect()) == {
        row.id: index for index, row in enumerate(sorted_rows)
    }


def test_previous_non_null_value_is_forward_filled_across_gaps(spark):
    rng = random.Random(4)
    positions = rng.sample(range(-300, 300), 150)
    rows = [
        (rng.choice("ab"), pos, rng.choice([pos, *6 * [None]])) for pos in positions
    ]
    df = spark.createDataFrame(rows, "team string, place bigint, value bigint")
    actual = with_previous_non_null(
        df, "before", F.col("value"), F.col("place"), 10, ["team"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        prior_values = [
            value
            for team, pos, value in rows
            if team == row.team and pos < row.place and value is not None
        ]
        assert row.before == max(prior_values, default=None)


def test_applying_diff_to_old_table_yields_new_table(spark):
    old_df = spark.createDataFrame(
        [(None, 1.0), (1, math.nan), (2, None), (3, 0.0), (4, None)],
        "key int, value double",
    )
    new_df = spark.createDataFrame(
        [(None, 2.0), (1, math.nan), (2, 5.0), (3, -0.0), (5, None)],
        "key int, value double",
    )
    changes_df = diff_tables(old_df, new_df, ["key"])
    actions = dict(changes_df.select("key", "action").collect())
    assert actions == {
        None: "update",
        1: None,
        2: "update",
        3: None,
        4: "delete",
        5: "insert",
    }
    assert (
        diff_tables(apply_changes(old_df, changes_df, ["key"]), new_df, ["key"])
        .filter("action IS NOT NULL")
        .isEmpty()
    )
