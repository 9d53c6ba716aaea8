"""Tests for jobs that depend on stored state: summary refresh, snapshot merge, import skipping and backups."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from fieldtally.ingest.backups import Backups
from fieldtally.ingest.merging import MERGED_TABLE, snapshot_merge
from fieldtally.ingest.merging_sql import SNAPSHOT_MERGE
from fieldtally.ingest.source_checks import import_skip_decision
from fieldtally.ingest.summarising import REFRESHABLE, store_summaries, summary_refresh
from fieldtally.plans.summaries import stored_name, get_summary
from fieldtally.presets import AS_OF
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.run_log import LockError, RunLog
from fieldtally.sources.store import Draft, Store
from fieldtally.sources.tables import open_tables
from tests.building import make_sighting, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows

SUNDAYS = [date(2026, 3, 1) + timedelta(weeks=week) for week in range(4)]


def test_summary_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert not summary_refresh(spark, awkward_dir, tmp_path).isEmpty()
    refreshed = Store.at(spark, tmp_path).live()
    assert summary_refresh(spark, awkward_dir, tmp_path).isEmpty()
    for name in REFRESHABLE:
        assert_same_rows(
            refreshed[stored_name(name)],
            get_summary(open_tables(spark, awkward_dir), name),
        )
        assert Store.at(spark, tmp_path).live().parts(
            stored_name(name)
        ) == refreshed.parts(stored_name(name))


def test_summary_refresh_updates_only_selected_summaries(
    spark, awkward_dir, empty_dir, tmp_path
):
    store_summaries(spark, empty_dir, tmp_path, ["monthly", "grades"])
    changes_df = summary_refresh(spark, awkward_dir, tmp_path, ["grades"])
    assert changes_df.select("summary_name", "action").distinct().collect() == [
        ("grades", "insert")
    ]
    assert Store.at(spark, tmp_path).live()[stored_name("monthly")].isEmpty()
    with pytest.raises(ValueError, match="unknown summaries"):
        summary_refresh(spark, awkward_dir, tmp_path, ["weekly"])


def test_summary_refresh_updates_taxon_name_without_reporting_change(spark, tmp_path):
    for name in ("Rana vetus", "Rana nova"):
        rows = [make_sighting(1, taxon_id=7)]
        taxa = [{"taxon_id": 7, "name": name}]
        source_dir = write_tables(
            tmp_path / name, sightings=rows, prior_sightings=rows, taxa=taxa
        )
        assert summary_refresh(
            spark, source_dir, tmp_path / "store", ["taxa"]
        ).isEmpty()
    live_tables = Store.at(spark, tmp_path / "store").live()
    assert (
        list(live_tables) == ["summary_taxa"]
        and live_tables["summary_taxa"].first().name == "Rana nova"
    )


def test_snapshot_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_commit = Draft.commit

    def fail_after_first_version(draft: Draft):
        if draft.number > 1:
            raise InterruptedError
        return original_commit(draft)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", fail_after_first_version)
        snapshot_merge(spark, awkward_dir, tmp_path)
    baseline_df = (
        Store.at(spark, tmp_path).live()[MERGED_TABLE].drop("added_on", "changed_on")
    )
    assert_same_rows(baseline_df, open_tables(spark, awkward_dir)["prior_sightings"])

    assert_matches_sql(
        snapshot_merge(spark, awkward_dir, tmp_path), SNAPSHOT_MERGE, awkward_dir
    )
    assert_matches_sql(
        snapshot_merge(spark, awkward_dir, tmp_path, date(2027, 1, 1)),
        SNAPSHOT_MERGE,
        awkward_dir,
    )


def _write_nightly_checks(data_dir, etags: dict[int, str | None], statuses: list[str]):
    listings = [
        {
            "checked_at": AS_OF + timedelta(days=night),
            "file_name": name,
            "etag": etag if name == "taxa" else "same",
        }
        for night, etag in etags.items()
        for name in ("photos", "taxa")
    ]
    runs = [
        {"id": 10 * index, "started_at": AS_OF, "status": status}
        for index, status in enumerate(statuses)
    ]
    return write_tables(data_dir, dump_listings=listings, import_log=runs)


def _actions(decision_df) -> list[str]:
    return [row.action for row in decision_df.collect() if row.action]


@pytest.mark.parametrize(
    ("etags", "statuses", "action"),
    [
        (["a", "", "a"], ["failed", "completed", "skipped", "running"], "skip"),
        (["a", "a"], ["completed", "failed", "skipped"], "import"),
        (["a", "a"], ["skipped"], "import"),
        (["a", "A"], ["completed"], "import"),
        (["a", None], ["completed"], "import"),
    ],
)
def test_import_is_skipped_only_if_etags_unchanged_since_completed_run(
    spark, tmp_path, etags, statuses, action
):
    source_dir = _write_nightly_checks(
        tmp_path / "source", dict(enumerate(etags)), statuses
    )
    assert _actions(import_skip_decision(spark, source_dir, tmp_path)) == [
        action,
        action,
    ]
    logged_runs = [
        (run.id, run.status, run.duration_seconds)
        for run in RunLog(spark, str(tmp_path)).newest_first()
    ]
    assert logged_runs == ([(31, "skipped", 0)] if action == "skip" else [])


def test_skip_is_logged_without_releasing_running_import_lock(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    active_run = run_log.begin()
    source_dir = _write_nightly_checks(
        tmp_path / "source", {0: "a", 1: "a"}, ["completed"]
    )
    assert _actions(import_skip_decision(spark, source_dir, tmp_path)) == [
        "skip",
        "skip",
    ]
    run_log.confirm_lock(active_run)
    with pytest.raises(LockError):
        run_log.begin()
    run_log.finish(active_run, "completed")
    assert [run.status for run in run_log.newest_first()] == ["skipped", "completed"]


def test_stored_etags_are_used_when_listing_has_no_prior_check(spark, tmp_path):
    for night, action in enumerate(["import", "skip"]):
        source_dir = _write_nightly_checks(
            tmp_path / str(night), {night: "a"}, ["completed"]
        )
        assert _actions(import_skip_decision(spark, source_dir, tmp_path)) == [
            action,
            action,
        ]


def test_restore_replaces_live_tables_and_preserves_rows_and_types(
    spark, awkward_dir, tmp_path
):
    backups = Backups(spark, f"{tmp_path}/backups")
    warehouse = Store.at(spark, tmp_path / "warehouse")
    backups.take(awkward_dir, SUNDAYS[0])
    warehouse.publish("stray", spark.range(1))
    backups.restore(warehouse.root)
    assert set(warehouse.live()) == set(SNAPSHOT_TABLES)
    for name, restored_df in warehouse.live().items():
        assert_same_rows(restored_df, open_tables(spark, awkward_dir)[name])


def test_retention_keeps_latest_backups_by_date_and_ignores_failed_backups(
    spark, tmp_path
):
    backups = Backups(spark, f"{tmp_path}/backups", keep=2)
    for week in (2, 0, 1):
        backups.add(SUNDAYS[week], {"weeks": spark.range(week)})
    with pytest.raises(PySparkException):
        backups.add(
            SUNDAYS[3],
            {"weeks": spark.range(1).selectExpr("string(raise_error('broken')) AS id")},
        )
    assert list(backups.complete()) == SUNDAYS[1:3]
    assert backups.restore(tmp_path / "warehouse")["weeks"].count() == 2
    assert backups.restore(tmp_path / "warehouse", SUNDAYS[1])["weeks"].count() == 1
    with pytest.raises(FileNotFoundError):
        backups.restore(tmp_path / "warehouse", SUNDAYS[3])
    with pytest.raises(FileExistsError):
        backups.add(SUNDAYS[2], {})


def test_expired_backup_from_another_process_is_listed_but_not_deleted(spark, tmp_path):
    external_backup_dir = tmp_path / "backup-2026-01-04-0a"
    (external_backup_dir / "versions").mkdir(parents=True)
    (external_backup_dir / "versions" / "000000000001.json").write_text(
        '{"tables": {}, "notes": {}}'
    )
    backups = Backups(spark, str(tmp_path), keep=1)
    backups.add(SUNDAYS[0], {})
    assert (
        backups.expired_paths() == [str(external_backup_dir)]
        and external_backup_dir.exists()
    )
    assert list(backups.complete()) == SUNDAYS[:1]
