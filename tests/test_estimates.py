"""Compare sketch estimates with exact results, at a cardinality high enough to force approximation."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldtally.functions.selections import Period
from fieldtally.plans.estimates import (
    estimate_active_observers,
    approx_active_observers,
    approx_cell_richness,
    approx_score_quantiles,
)
from fieldtally.plans.estimates_sql import (
    EXACT_ACTIVE_OBSERVERS,
    EXACT_CELL_RICHNESS,
    SORTED_SCORES,
)
from fieldtally.sources.store import Store
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    spark.range(200_000).selectExpr(
        "string(id) AS sighting_uuid",
        "xxhash64(id, 1) % 40000 AS observer_id",
        "CAST(pow(rand(1), 6) * 3 AS DECIMAL(15, 10)) AS latitude",
        "CAST(pow(rand(2), 6) * -3 AS DECIMAL(15, 10)) AS longitude",
        "pmod(xxhash64(id, 2), 30000) AS taxon_id",
        "if(id % 9 = 0, NULL, 'research') AS quality_grade",
        "date_add(DATE '2024-11-01', int(id % 150)) AS observed_on",
        "round(rand(3) * rand(4), 3) AS anomaly_score",
    ).write.parquet(f"{data_dir}/sightings.parquet")
    spark.range(25_000).selectExpr("id AS taxon_id", "'species' AS rank").write.parquet(
        f"{data_dir}/taxa.parquet"
    )
    return data_dir


@pytest.fixture(scope="module", params=["crowded_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _index_by_key(table) -> dict[tuple, int]:
    """Return the last column's values, keyed by a tuple of the other columns."""
    return {
        tuple(row.values())[:-1]: tuple(row.values())[-1] for row in table.to_pylist()
    }


def test_active_observers_are_within_five_percent(spark, folder):
    exact = _index_by_key(run_sql(EXACT_ACTIVE_OBSERVERS, folder))
    assert _index_by_key(
        approx_active_observers(spark, folder).toArrow()
    ) == pytest.approx(exact, rel=0.05)


def test_cell_richness_is_within_five_percent(spark, folder):
    exact = _index_by_key(run_sql(EXACT_CELL_RICHNESS, folder))
    assert _index_by_key(
        approx_cell_richness(spark, folder).toArrow()
    ) == pytest.approx(exact, rel=0.05)


def test_stored_sketches_are_compact_and_support_month_range_queries(
    spark, crowded_dir, tmp_path
):
    approx_active_observers(spark, crowded_dir, tmp_path)
    sketches = Store.at(spark, tmp_path).live()["observer_sketches"]
    winter = Period(date(2024, 12, 1), date(2025, 1, 31))
    winter_sightings = spark.read.parquet(f"{crowded_dir}/sightings.parquet").filter(
        winter.contains()
    )
    sighting_count, observer_count = winter_sightings.agg(
        F.count("*"), F.count_distinct("observer_id")
    ).first()
    assert estimate_active_observers(sketches, winter).first() == (
        sighting_count,
        pytest.approx(observer_count, rel=0.05),
    )
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 40_000


def test_quantiles_are_observed_scores_within_rank_error_bound(spark, folder):
    scores = {
        key[0]: values
        for key, values in _index_by_key(run_sql(SORTED_SCORES, folder)).items()
    }
    estimates = approx_score_quantiles(spark, folder).collect()
    assert len(estimates) == 4 * len(scores)
    for grade, quantile, score_count, score in estimates:
        assert score_count == len(scores[grade]) and score in scores[grade]
        assert (
            bisect_left(scores[grade], score)
            <= (float(quantile) + 0.001) * score_count + 1
        )
        assert (
            bisect_right(scores[grade], score)
            >= (float(quantile) - 0.001) * score_count - 1
        )
