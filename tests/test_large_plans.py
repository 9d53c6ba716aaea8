"""Tests for query plans on tables too large to broadcast, and for partition pruning in warehouse lookups."""

import re
from datetime import date

import pytest

from fieldtally import edition
from fieldtally.catalog import REPORTS
from fieldtally.functions.selections import Box
from fieldtally.ingest.backups import Backups
from fieldtally.ingest.publishing import snapshot_publish
from fieldtally.operators import ranking
from fieldtally.operators.joins import lookup
from fieldtally.plans.shared import sightings_in
from fieldtally.presets import STUDY_AREA, WORLD
from fieldtally.schemas import NEAR_REQUESTS
from fieldtally.sources.tables import open_tables
from tests.comparing import assert_same_rows, get_query_plan

PERIOD = "GreaterThanOrEqual(observed_on,2016-05-01)"
GRADE = "EqualTo(quality_grade,research)"
LOCATED = "IsNotNull(latitude)"
BOX = "LessThanOrEqual(longitude,-83.5"


def _pushed_filters(df) -> list[str]:
    return re.findall("^PushedFilters.*", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("report", "wanted"),
    [
        (edition.herp_monthly, [PERIOD, GRADE]),
        (edition.herp_site_matrix, [PERIOD, GRADE, LOCATED]),
        (edition.site_beta_diversity, [PERIOD, GRADE, LOCATED]),
        (REPORTS["region_top_species"], [BOX, GRADE]),
        (REPORTS["region_top_observers"], [BOX, GRADE]),
        (REPORTS["region_map_points"], [BOX, GRADE]),
    ],
)
def test_report_filters_are_pushed_down_with_salted_join(
    shuffling_spark, awkward_dir, report, wanted
):
    report_df = report(shuffling_spark, awkward_dir)
    assert "salt" in get_query_plan(report_df)
    assert any(
        all(predicate in pushed for predicate in wanted)
        for pushed in _pushed_filters(report_df)
    )


def test_filter_after_salted_join_is_pushed_down(shuffling_spark, awkward_dir):
    tables = open_tables(shuffling_spark, awkward_dir)
    filtered_df = lookup(tables["sightings"], tables["taxa"], "taxon_id").filter(
        "quality_grade = 'research'"
    )
    assert "salt" in get_query_plan(filtered_df) and any(
        GRADE in pushed for pushed in _pushed_filters(filtered_df)
    )


@pytest.mark.parametrize(
    "name", ["region_top_observers", "blitz_leaderboard", "observer_detail"]
)
def test_sightings_are_aggregated_before_observers_join(
    shuffling_spark, awkward_dir, name
):
    plan = get_query_plan(REPORTS[name](shuffling_spark, awkward_dir), "simple")
    assert re.search(
        r"Join \[observer_id.*?HashAggregate\(keys=\[[^]]*observer_id#\w+, taxon_id",
        plan,
        re.DOTALL,
    )


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("tiled")
    snapshot_publish(spark, awkward_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "box",
    [STUDY_AREA, WORLD, Box(0, 0, 0, 0), Box(45, 999, -999, 180), Box(5, 1, 5, 1)],
)
def test_tile_pruning_keeps_all_sightings_in_box(spark, awkward_dir, warehouse, box):
    assert_same_rows(
        *(
            sightings_in(open_tables(spark, source), box)
            for source in (warehouse, awkward_dir)
        )
    )


def test_small_box_reads_only_its_tile_partition_after_restore(
    spark, awkward_dir, warehouse, tmp_path
):
    backups = Backups(spark, f"{tmp_path}/backups")
    backups.take(warehouse, date(2026, 1, 1))
    backups.restore(tmp_path / "restored")
    extract_df = REPORTS["area_extract"](spark, tmp_path / "restored")
    (partition,) = (
        extract_df.selectExpr("regexp_extract(input_file_name(), 'tile=[0-9]+', 0)")
        .distinct()
        .first()
    )
    pruned_files = [
        path
        for path in tmp_path.glob("restored/data/*/tile=*/*.parquet")
        if path.parent.name != partition
    ]
    for path in pruned_files:
        path.write_text("made up for the test: a file that cannot be opened as Parquet")
    assert len(pruned_files) > 3
    assert_same_rows(
        *(
            REPORTS["area_extract"](spark, source)
            for source in (tmp_path / "restored", awkward_dir)
        )
    )


@pytest.mark.parametrize("name", ["sightings_near_batch", "near_species_summary"])
def test_single_request_batch_sorts_only_nearby_sightings(
    spark, sample_dir, monkeypatch, name
):
    captured_dfs = []
    materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda *args: captured_dfs.append(materialize(*args)) or captured_dfs[-1],
    )
    requests_df = spark.createDataFrame([(1, 10.43, -83.98, 5.0, 10)], NEAR_REQUESTS)
    tables = open_tables(spark, sample_dir).including({"near_requests": requests_df})
    assert not REPORTS[name](spark, tables).isEmpty()
    assert 0 < sum(df.count() for df in captured_dfs) < tables["sightings"].count() / 5
