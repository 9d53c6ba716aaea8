"""Tests for non-default report arguments, warehouse-backed reports and report query plans."""

import re
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from fieldtally.catalog import REPORTS
from fieldtally.edition import FIVE_YEARS, TEN_YEARS
from fieldtally.functions.dates import now
from fieldtally.functions.selections import Box, LastYears, Period, Region
from fieldtally.ingest import summarising_sql
from fieldtally.ingest.importing import import_parquet
from fieldtally.ingest.publishing import create_warehouse
from fieldtally.plans import (
    herps,
    herps_sql,
    monitoring,
    observers_sql,
    regions,
    regions_sql,
    tree,
    tree_sql,
)
from fieldtally.plans.places_sql import AREA_CHECKLIST
from fieldtally.plans.sites_sql import HERP_SITE_MATRIX
from fieldtally.plans.summaries import (
    SUMMARIES,
    clade_grid,
    species_area,
    species_sets,
    stored_name,
)
from fieldtally.presets import AS_OF, HERP_CLASSES, HERP_GROUPS, REGIONS
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.store import Store
from fieldtally.sources.tables import open_tables, table_path
from tests.building import make_sighting, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_query_plan

SUMMARY_BACKED_REPORTS = [
    "data_quality_alerts",
    "grade_options",
    "herp_density_map",
    "observer_activity",
    "overview_categories",
    "overview_density_map",
    "overview_leaders",
    "overview_seasonality",
    "rank_rollup",
    "species_area_scale_check",
    "species_area_table",
    "taxon_children",
]


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warehouse")
    import_parquet(
        spark, {name: table_path(awkward_dir, name) for name in SNAPSHOT_TABLES}, folder
    )
    return folder


@pytest.mark.parametrize("name", SUMMARY_BACKED_REPORTS)
def test_warehouse_report_matches_source_without_scanning_sightings(
    spark, awkward_dir, warehouse, name
):
    kwargs = {"as_of": AS_OF} if name == "data_quality_alerts" else {}
    report_df = REPORTS[name](spark, warehouse, **kwargs)
    assert not any("-sightings-" in path for path in report_df.inputFiles())
    assert_same_rows(report_df, REPORTS[name](spark, awkward_dir, **kwargs))


@pytest.mark.parametrize(
    "name", ["overview_totals", "observer_detail", "area_checklist", "area_extract"]
)
def test_published_and_source_tables_produce_same_report(
    spark, awkward_dir, warehouse, name
):
    assert_same_rows(REPORTS[name](spark, warehouse), REPORTS[name](spark, awkward_dir))


def test_new_warehouse_has_empty_tables_and_summaries_with_correct_schemas(
    spark, warehouse, tmp_path
):
    for folder in (tmp_path, warehouse):
        create_warehouse(spark, folder)
    empty = Store.at(spark, tmp_path).live()
    populated = Store.at(spark, warehouse).live()
    for name in (*SNAPSHOT_TABLES, *map(stored_name, SUMMARIES)):
        assert empty[name].isEmpty() and not populated[name].isEmpty()
        assert empty[name].dtypes == populated[name].dtypes
    assert REPORTS["overview_totals"](spark, tmp_path).collect() == [
        (0, 0, 0, 0, None, None)
    ]
    assert monitoring.import_health(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    "name", ["observer_growth", "observer_detail", "observer_diversity"]
)
def test_observer_reports_filter_by_observer_id(spark, awkward_dir, name):
    sql = getattr(observers_sql, name.upper()).replace(
        "FROM sightings", "FROM (FROM sightings WHERE observer_id = 3)"
    )
    kwargs = {"period": FIVE_YEARS} if name == "observer_growth" else {}
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir, observer_id=3, **kwargs), sql, awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "herp_totals",
        "herp_monthly",
        "herp_seasonality",
        "herp_top_families",
        "herp_density_map",
    ],
)
def test_herp_reports_accept_multiple_grades(spark, awkward_dir, name):
    sql = getattr(herps_sql, name.upper()).replace(
        "= 'research'", "IN ('casual', 'needs_id')"
    )
    kwargs = {"period": TEN_YEARS} if name == "herp_monthly" else {}
    assert_matches_sql(
        REPORTS[name](spark, awkward_dir, grades=("casual", "needs_id"), **kwargs),
        sql,
        awkward_dir,
    )


def test_herp_reports_and_summaries_accept_custom_clades(spark, awkward_dir):
    clades = {"frogs": 20979, "snakes": 85553}
    tables = open_tables(spark, awkward_dir)
    groups = clades | {
        name: HERP_GROUPS[name] for name in HERP_GROUPS if name not in HERP_CLASSES
    }
    replacements = {
        "20978": "20979",
        "26036": "85553",
        "amphibia": "frogs",
        "reptilia": "snakes",
    }
    replacements |= {"Amphibia": "Frogs", "Reptilia": "Snakes"}
    for sql, df in {
        herps_sql.HERP_MONTHLY: herps.herp_monthly(
            spark, tables, period=TEN_YEARS, classes=clades
        ),
        herps_sql.HERP_SPECIES_RICHNESS: herps.herp_species_richness(
            spark, tables, period=TEN_YEARS, classes=clades
        ),
        HERP_SITE_MATRIX: REPORTS["herp_site_matrix"](
            spark, tables, period=TEN_YEARS, classes=clades
        ),
        summarising_sql.SUMMARY_HERP_GRID: clade_grid(tables, clades),
        summarising_sql.SUMMARY_SPECIES_SETS: species_sets(tables, clades, groups),
        summarising_sql.SUMMARY_SPECIES_AREA: species_area(tables, clades, groups),
    }.items():
        assert_matches_sql(
            df,
            re.sub("|".join(replacements), lambda match: replacements[match[0]], sql),
            awkward_dir,
        )


def test_prefiltering_photos_preserves_sighting_attribution(
    spark, awkward_dir, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    for source in (awkward_dir, warehouse):
        assert_matches_sql(
            REPORTS["area_checklist"](session, source), AREA_CHECKLIST, awkward_dir
        )


def test_period_can_start_and_end_mid_month(spark, awkward_dir):
    sql = herps_sql.HERP_MONTHLY.replace("2016-05-01", "2025-05-30").replace(
        "2026-05-01", "2025-06-02"
    )
    period = Period(date(2025, 5, 30), date(2025, 6, 2))
    assert_matches_sql(
        herps.herp_monthly(spark, awkward_dir, period=period), sql, awkward_dir
    )


def test_default_periods_are_relative_to_current_date(spark, tmp_path):
    assert LastYears(5, date(2024, 2, 29)).period() == Period(
        date(2019, 2, 28), date(2024, 2, 29)
    )
    days = [now().date() - timedelta(days=age) for age in (0, 6 * 365, 11 * 365)]
    frogs = [
        make_sighting(n, taxon_id=20978, quality_grade="research", observed_on=day)
        for n, day in enumerate(days)
    ]
    folder = write_tables(tmp_path, sightings=frogs, taxa=[{"taxon_id": 20978}])
    for name, expected in {
        "overview_monthly": days[:1],
        "herp_monthly": days[:2],
    }.items():
        assert {row.month for row in REPORTS[name](spark, folder).collect()} == {
            day.replace(day=1) for day in expected
        }


def test_region_accepts_custom_box_clade_and_grades(spark, awkward_dir):
    custom_regions = REGIONS | {
        "frogs": Region(Box(10, 36, -84.5, -83.2), ("casual",), clade=26036)
    }
    sql = (
        regions_sql.REGION_TOTALS.replace("AND 11", "AND 36")
        .replace("-83.5", "-83.2")
        .replace("20979", "26036")
    )
    sql = sql.replace(
        "'frogs', quality_grade = 'research'", "'frogs', quality_grade = 'casual'"
    )
    assert_matches_sql(
        regions.region_totals(spark, awkward_dir, custom_regions), sql, awkward_dir
    )


@pytest.mark.parametrize("taxon_id", [981, 620, 769, 404])
def test_single_taxon_lineage_stops_at_root_cycle_or_missing_taxon(
    spark, awkward_dir, taxon_id
):
    sql = f"FROM ({tree_sql.TAXON_LINEAGE}) WHERE target_taxon_id = {taxon_id}"
    assert_matches_sql(
        tree.taxon_lineage(spark, awkward_dir, taxon_id), sql, awkward_dir
    )


def test_single_taxon_lineage_pushes_down_id_filter_without_materializing(
    spark, awkward_dir
):
    lineage = tree.taxon_lineage(spark, awkward_dir, 981)
    assert all(
        "taxa.parquet" in path for path in lineage.inputFiles()
    ) and "In(taxon_id" in get_query_plan(lineage)


def test_tree_reports_filter_by_parent_and_rank(spark, awkward_dir):
    children_sql = (
        f"FROM ({tree_sql.TAXON_CHILDREN}) WHERE parent_id = 200 AND rank_no <= 5"
    )
    assert_matches_sql(
        tree.taxon_children(spark, awkward_dir, parent_id=200, limit=5),
        children_sql,
        awkward_dir,
    )
    orders_sql = f"FROM ({tree_sql.RANK_ROLLUP}) WHERE rank = 'order'"
    assert_matches_sql(
        tree.rank_rollup(spark, awkward_dir, ["order"]), orders_sql, awkward_dir
    )


def test_missing_source_path_raises_instead_of_reading_empty_log(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitoring.import_alerts(spark, tmp_path / "mistyped")


@pytest.mark.parametrize("excess", [0, 1])
def test_alerts_fire_only_above_threshold(spark, tmp_path, excess):
    as_of = AS_OF.replace(hour=0) + timedelta(seconds=excess)
    run_timestamp = AS_OF - timedelta(hours=48)
    completed = {
        "started_at": run_timestamp,
        "finished_at": run_timestamp,
        "status": "completed",
    }
    runs = [
        {"id": 1, "sightings_count": 1000, **completed},
        {"id": 2, "sightings_count": 900 - excess, **completed},
        {"id": 3, "started_at": AS_OF - timedelta(hours=16), "status": "running"},
        {"id": 4 * excess, "started_at": run_timestamp, "status": "failed"},
    ]
    day = AS_OF.date() - timedelta(days=90)
    extent = 1 - excess / 1000
    sightings = [
        make_sighting(
            i,
            i % 2 * extent,
            0,
            taxon_id=None if i < 15 + excess else 1,
            observed_on=day,
        )
        for i in range(100)
    ]
    folder = write_tables(tmp_path, import_log=runs, sightings=sightings)
    alerts = monitoring.import_alerts(spark, folder, as_of).union(
        monitoring.data_quality_alerts(spark, folder, as_of)
    )
    assert dict(alerts.select("rule_name", "firing").collect()) == dict.fromkeys(
        monitoring.RULES, bool(excess)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_forced_broadcast_cartesian_product_or_row_wise_udf(
    shuffling_spark, empty_dir, name
):
    plan = get_query_plan(REPORTS[name](shuffling_spark, empty_dir))
    assert not re.findall("Broadcast|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("sightings_near", "GreaterThanOrEqual(latitude,35.4", "observer_id"),
        ("region_top_species", "LessThanOrEqual(longitude,-83.5", "sighting_uuid"),
        (
            "herp_monthly",
            f"GreaterThanOrEqual(observed_on,{now().year - 10}-",
            "latitude",
        ),
        ("area_checklist", "EqualTo(quality_grade,research)", "license"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, name, pushed, unread
):
    plan = get_query_plan(REPORTS[name](spark, awkward_dir))
    assert any(
        pushed in line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert unread not in plan
