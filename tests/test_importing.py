"""Tests for the nightly import. The corrupt deliveries are synthetic."""

import gzip
import json
import subprocess
import sys
import time
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldtally.ingest.importing import (
    DeliveryRejectedError,
    ImportRun,
    import_delivery,
    import_parquet,
)
from fieldtally.ingest.loading import load_table
from fieldtally.ingest.publishing import import_profile, snapshot_publish
from fieldtally.ingest.validation import delivery_rejects
from fieldtally.plans.monitoring import PROFILES_TABLE, import_health
from fieldtally.plans.summaries import SUMMARIES, stored_name
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources import deliveries, run_log
from fieldtally.sources.run_log import LockError, RunLog
from fieldtally.sources.store import Store
from fieldtally.sources.tables import open_tables
from tests.building import (
    header,
    line,
    make_sighting,
    make_valid_files,
    write_delivery,
    write_gzip,
    write_rows,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Create a warehouse with one completed import of ten sightings. Tests that share it may only add failed runs."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    import_delivery(
        spark,
        write_delivery(tmp_path_factory.mktemp("delivery"), make_valid_files(10)),
        warehouse_dir,
    )
    return warehouse_dir


def _get_import_statuses(spark, warehouse) -> list[str]:
    return [
        run.status
        for run in open_tables(spark, warehouse)["import_log"].orderBy("id").collect()
    ]


def _write_snapshot(output_dir, num_sightings: int) -> dict[str, str]:
    path = output_dir / f"{num_sightings}.parquet"
    write_rows(path, "sightings", [make_sighting(i) for i in range(num_sightings)])
    return {"sightings": str(path)}


def test_import_publishes_typed_tables_with_summaries_profile_and_log(spark, warehouse):
    live_tables = Store.at(spark, warehouse).live()
    assert set(live_tables) == {
        *SNAPSHOT_TABLES,
        *map(stored_name, SUMMARIES),
        PROFILES_TABLE,
    }
    assert live_tables["sightings"].select(
        "point_lon", "point_lat"
    ).distinct().collect() == [(-84.0, 10.5)]
    assert live_tables["taxa"].first().parent_id == 20978
    assert live_tables["observers"].first().name == ' "N" \\N'
    assert live_tables[stored_name("species_sets")].select(
        "taxon_ids", "sighting_count"
    ).collect() == [([981], 10)]
    assert live_tables[PROFILES_TABLE].select(
        "import_id", "quality_research"
    ).collect() == [(1, 10)]
    health = import_health(spark, warehouse).first()
    assert (
        health.sightings_count,
        health.photos_count,
        health.taxa_count,
        health.observers_count,
    ) == (10, 3, 1, 1)


@pytest.mark.parametrize(
    ("damage", "failure"),
    [
        ({"taxa": None}, "header"),
        ({"taxa": []}, "header"),
        (
            {
                "photos": ["\ufeff" + header("photos")],
                "sightings": make_valid_files(1)["sightings"],
            },
            "header",
        ),
        ({"sightings": [*make_valid_files(3)["sightings"], "cut sh"]}, "row_drop"),
        ({"sightings": [*make_valid_files(4)["sightings"], ""]}, "malformed"),
        ({"photos": 2 * [header("photos")]}, "malformed"),
    ],
)
def test_invalid_delivery_is_rejected_and_leaves_data_unchanged(
    spark, warehouse, tmp_path, damage, failure
):
    paths_before = sorted((warehouse / "data").iterdir())
    files = {
        table: lines
        for table, lines in (make_valid_files(10) | damage).items()
        if lines is not None
    }
    with pytest.raises(DeliveryRejectedError) as exc_info:
        import_delivery(spark, write_delivery(tmp_path, files), warehouse)
    run = RunLog(spark, str(warehouse)).latest()
    assert exc_info.value.failure == failure
    assert (
        run.status == "failed"
        and run.error_message.startswith(failure)
        and run.duration_seconds >= 0
    )
    assert Store.at(spark, warehouse).live().number == 1
    assert sorted((warehouse / "data").iterdir()) == paths_before


def test_row_drop_threshold_is_configurable(spark, warehouse, tmp_path):
    with pytest.raises(DeliveryRejectedError, match="row_drop"):
        import_delivery(
            spark,
            write_delivery(tmp_path, make_valid_files(8)),
            warehouse,
            max_drop_pct=10,
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda compressed: compressed[:-400],
        lambda compressed: compressed[:-8] + bytes(8),
        gzip.decompress,
    ],
    ids=["cut short", "wrong checksum", "not packed"],
)
def test_corrupt_archive_fails_the_run(spark, warehouse, tmp_path, damage):
    archive = write_delivery(tmp_path, make_valid_files(3000)) / "sightings.csv.gz"
    archive.write_bytes(damage(archive.read_bytes()))
    with pytest.raises((PySparkException, Py4JJavaError)):
        import_delivery(spark, tmp_path, warehouse)
    assert _get_import_statuses(spark, warehouse)[-1] == "failed"
    assert Store.at(spark, warehouse).live().number == 1


def test_unchanged_input_is_skipped_only_after_completed_import(spark, tmp_path):
    snapshot = _write_snapshot(tmp_path, 3)
    warehouse = tmp_path / "warehouse"
    for _ in range(3):
        import_parquet(spark, snapshot, warehouse, summaries=[])
    with pytest.raises(DeliveryRejectedError):
        import_delivery(spark, tmp_path / "nothing", warehouse)
    import_parquet(spark, snapshot, warehouse, summaries=[])
    import_parquet(spark, _write_snapshot(tmp_path, 4), warehouse, summaries=[])
    assert _get_import_statuses(spark, warehouse) == [
        "completed",
        "skipped",
        "skipped",
        "failed",
        "completed",
        "completed",
    ]
    assert sorted(
        row.import_id for row in open_tables(spark, warehouse)[PROFILES_TABLE].collect()
    ) == [1, 5, 6]


def test_lock_takeover_requires_expired_lease_and_blocks_stale_publish(spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    snapshot = _write_snapshot(tmp_path, 3)
    stalled_run = ImportRun.begin(RunLog(spark, str(warehouse)))
    stalled_run.stage(
        {"sightings": spark.read.parquet(_write_snapshot(tmp_path, 9)["sightings"])},
        ["monthly"],
    )
    with pytest.raises(LockError):
        import_parquet(spark, snapshot, warehouse, ["monthly"])
    assert (
        _get_import_statuses(spark, warehouse) == ["running"]
        and not Store.at(spark, warehouse).live()
    )

    import_parquet(spark, snapshot, warehouse, ["monthly"], lease=timedelta(0))
    with pytest.raises(LockError):
        stalled_run.publish("too late")
    assert _get_import_statuses(spark, warehouse) == ["failed", "completed"]
    assert open_tables(spark, warehouse)["sightings"].count() == 3
    assert len(list((warehouse / "data").iterdir())) == 3


def test_lock_held_by_dead_process_is_reclaimed_immediately(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.begin()
    with subprocess.Popen([sys.executable, "-c", ""]) as process:
        process.wait()
    (entry_path,) = (tmp_path / "log").glob("*.json")
    entry_path.write_text(
        json.dumps(json.loads(entry_path.read_text()) | {"pid": process.pid})
    )
    assert log.begin().id == 2


def test_lease_expires_only_after_renewal_stops(spark, tmp_path):
    log = RunLog(spark, str(tmp_path), timedelta(seconds=2))
    with log.renewing(log.begin()):
        time.sleep(2.5)
        with pytest.raises(LockError):
            log.begin()
    time.sleep(2)
    assert log.begin().id == 2


def test_lock_held_by_live_local_process_is_never_reclaimed(
    spark, tmp_path, monkeypatch
):
    log = RunLog(spark, str(tmp_path), timedelta(0))
    with subprocess.Popen(
        [sys.executable, "-c", "import sys; sys.stdin.read()"], stdin=subprocess.PIPE
    ) as lock_holder:
        with monkeypatch.context() as patch:
            patch.setattr(run_log.os, "getpid", lambda: lock_holder.pid)
            log.begin()
        with pytest.raises(LockError):
            log.begin()
    assert log.begin().id == 2


def test_snapshot_publish_drops_stale_summaries(spark, tmp_path, awkward_dir):
    warehouse = tmp_path / "warehouse"
    import_parquet(spark, _write_snapshot(tmp_path, 3), warehouse, ["monthly"])
    first_result, second_result = (
        sorted(snapshot_publish(spark, awkward_dir, warehouse).collect())
        for _ in range(2)
    )
    assert first_result == second_result
    assert set(Store.at(spark, warehouse).live()) == {*SNAPSHOT_TABLES, PROFILES_TABLE}


def test_profiles_are_appended_under_their_import_ids(spark, awkward_dir, tmp_path):
    for import_id in (None, 40, None):
        import_profile(spark, awkward_dir, tmp_path, import_id)
    assert sorted(
        row.import_id for row in open_tables(spark, tmp_path)[PROFILES_TABLE].collect()
    ) == [1, 40, 41]


@pytest.mark.parametrize("large_piece_bytes", [0, deliveries.LARGE_PIECE_BYTES])
def test_multipart_file_skips_header_in_first_part_only(
    spark, tmp_path, monkeypatch, large_piece_bytes
):
    monkeypatch.setattr(deliveries, "LARGE_PIECE_BYTES", large_piece_bytes)
    for part_index, ids in enumerate([(1, 2), (3, 3), (), (4, "x")]):
        lines = [line("observers", observer_id=observer_id) for observer_id in ids]
        write_gzip(tmp_path / f"a/observers.csv.gz/{part_index}.gz", lines)
    dump_dirs = {
        1: f"{tmp_path}/a",
        2: str(write_delivery(tmp_path / "b", make_valid_files(1))),
        3: f"{tmp_path}/missing",
    }
    loaded_df = load_table(spark, dump_dirs, "observers", tmp_path / "typed")
    assert sorted(loaded_df.select("dump_id", "observer_id").collect()) == [
        (1, 2),
        (1, 3),
        (1, 3),
        (1, 4),
        (2, 7),
    ]
    assert sorted(path.name for path in (tmp_path / "typed").glob("dump_id=*")) == [
        "dump_id=1",
        "dump_id=2",
    ]


def test_delivery_rejects_reports_invalid_utf8(spark, tmp_path):
    archive = write_delivery(tmp_path, make_valid_files(2)) / "observers.csv.gz"
    archive.write_bytes(gzip.compress(b"observer_id\n1\tok\t\n2\t\xff\t"))
    rejects_df = delivery_rejects(spark, tmp_path).select(
        "file_name", "reason", "column_name"
    )
    assert rejects_df.collect() == [("observers.csv", "bad_value", "login")]
