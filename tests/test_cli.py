import csv
from pathlib import Path

import pytest

from fieldtally.cli import main
from tests.building import make_valid_files, write_delivery


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    delivery_dir = tmp_path_factory.mktemp("delivery")
    assert main(["init", str(warehouse_dir)]) == 0
    assert (
        main(
            [
                "import",
                str(write_delivery(delivery_dir, make_valid_files(6))),
                str(warehouse_dir),
            ]
        )
        == 0
    )
    return str(warehouse_dir)


@pytest.fixture
def rows_of(tmp_path_factory):
    def run_command(*args: str) -> list[dict]:
        output = tmp_path_factory.mktemp("command") / "rows"
        assert main([*args, "--output", str(output)]) == 0
        return [
            row
            for path in output.glob("part-*")
            for row in csv.DictReader(path.read_text().splitlines())
        ]

    return run_command


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (["herp_totals"], "total", ["6"]),
        (["herp_totals", "grades=casual,needs_id"], "total", ["0"]),
        (["herp_totals", "classes=frogs:981,birds:3"], "frogs", ["6"]),
        (["overview_monthly", "period=2025-06-01,2025-06-30"], "sightings", ["6"]),
        (
            ["sightings_near", "lat=10.5", "lon=-84", "limit=2"],
            "distance_m",
            ["0.0", "0.0"],
        ),
        (["overview_monthly", "as_of=2030-06-01"], "sightings", ["6"]),
        (["overview_monthly", "as_of=2030-06-02"], "sightings", []),
        (["rolling_trends", "as_of=2034-01-01"], "series", ["amphibia"]),
        (
            [
                "blitz_report",
                "period=2025-06-01,2025-06-01",
                "box=10,11,-85,-83",
                "sections=total",
            ],
            "sightings",
            ["6"],
        ),
        (["area_checklist", "box=0,1,0,1"], "species", []),
        (["region_totals", "regions=10,11,-85,-83,20978,research"], "sightings", ["6"]),
        (["taxa_search", "query=ict", "substring=true"], "name", ["Rana ficta"]),
        (["taxon_children", "parent_id=20978"], "taxon_id", ["981"]),
    ],
)
def test_report_settings_are_parsed_from_strings(
    warehouse, rows_of, report, column, expected
):
    assert [row[column] for row in rows_of("report", warehouse, *report)] == expected


def test_request_and_sql_commands_query_tables_and_summaries(warehouse, rows_of):
    assert rows_of(
        "request", warehouse, "summary_species_sets", "select=taxon_ids"
    ) == [{"taxon_ids": "[981]"}]
    statement = (
        "SELECT parent_id, sighting_count FROM taxa JOIN summary_taxa USING (taxon_id)"
    )
    assert rows_of("sql", warehouse, statement) == [
        {"parent_id": "20978", "sighting_count": "6"}
    ]


def test_stream_is_idempotent_without_new_input(spark, awkward_dir, rows_of, tmp_path):
    first_run, second_run = (
        rows_of("stream", str(awkward_dir), str(tmp_path), "count_drop_alerts")
        for _ in range(2)
    )
    assert first_run and first_run == second_run


def test_firing_alerts_are_printed_and_set_exit_status(warehouse, capsys):
    assert main(["alerts", warehouse]) == 1
    stdout = capsys.readouterr().out
    assert "critical: geo_collapse" in stdout and "import_stale" not in stdout


def test_lists_table_sizes_and_retired_paths(warehouse, capsys):
    orphan_dir = Path(warehouse, "data", "1-sightings-0123")
    orphan_dir.mkdir()
    assert main(["sizes", warehouse]) == main(["retired", warehouse]) == 0
    *sizes, retired = capsys.readouterr().out.splitlines()
    assert len(sizes) == 15 and all(int(size.split("\t")[1]) > 0 for size in sizes)
    assert retired == str(orphan_dir)


def test_backup_can_be_restored_summarised_and_exported(warehouse, rows_of, tmp_path):
    assert main(["backup", warehouse, f"{tmp_path}/backups"]) == 0
    assert main(["restore", f"{tmp_path}/backups", f"{tmp_path}/restored"]) == 0
    assert main(["summarise", f"{tmp_path}/restored", "grades"]) == 0
    assert (
        main(
            [
                "export",
                f"{tmp_path}/restored",
                f"{tmp_path}/archive",
                "--format",
                "dwca",
            ]
        )
        == 0
    )
    assert (tmp_path / "archive" / "meta.xml").exists()
    assert rows_of("report", f"{tmp_path}/restored", "grade_options") == [
        {"quality_grade": "research"}
    ]


def test_user_errors_are_reported_without_traceback(warehouse, tmp_path, capsys):
    error_cases = {
        "sightings.csv.gz is missing": [
            "import",
            f"{tmp_path}/nothing",
            f"{tmp_path}/warehouse",
        ],
        "no setting 'colour'": ["report", warehouse, "herp_totals", "colour=green"],
        "'1,2' does not fit box": ["report", warehouse, "area_checklist", "box=1,2"],
        "does not exist": ["report", f"{tmp_path}/nothing", "herp_totals"],
        "`colour` cannot be resolved": ["sql", warehouse, "SELECT colour FROM taxa"],
        "already exists": ["export", warehouse, warehouse],
    }
    for expected_message, args in error_cases.items():
        assert main(args) == 1
        assert expected_message in capsys.readouterr().err.splitlines()[-1]
