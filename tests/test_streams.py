"""A stream's final table must not depend on arrival order, batching or restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.ingest.validation_sql import DUMP_REJECTS
from fieldtally.sources import buckets
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming import final_tables_sql, stream_tables
from fieldtally.streaming.arrivals import LAST_BATCH_KEY, Pace
from fieldtally.streaming.blitz_species import stream_blitz_species
from fieldtally.streaming.count_drops import stream_count_drop_alerts
from fieldtally.streaming.daily_activity import stream_daily_activity
from fieldtally.streaming.dump_upsert import REJECTED_LINES, stream_dump_upsert
from fieldtally.streaming.observer_bursts import stream_observer_bursts
from fieldtally.streaming.photo_matches import stream_photo_matches
from fieldtally.streaming.stream_tables import StreamTable
from tests.awkward import generate_edge_case_tables
from tests.building import make_sighting, write_rows
from tests.comparing import assert_matches_sql, get_query_plan

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
STREAMED_TABLES = {
    stream_blitz_species: ["sightings"],
    stream_count_drop_alerts: ["import_log"],
    stream_daily_activity: ["sightings"],
    stream_dump_upsert: ["dump_lines"],
    stream_observer_bursts: ["sightings"],
    stream_photo_matches: ["sightings", "photos"],
}


def _make_failing_commit(fail_after_commit: bool):
    original_commit = Draft.commit

    def failing_commit(draft: Draft, **metadata):
        if fail_after_commit:
            original_commit(draft, **metadata)
        raise InterruptedError

    return failing_commit


def _write_stream_inputs(input_dir, stream, *shards: int) -> None:
    """Write the static tables, plus one file per selected shard (0-3) of each streamed table's shuffled rows."""
    rows = generate_edge_case_tables()
    for table in ("taxa", "blitz_events"):
        write_rows(input_dir / f"{table}.parquet", table, rows[table])
    for table in STREAMED_TABLES[stream]:
        for shard in shards:
            write_rows(
                input_dir / f"{table}.parquet" / f"{shard}.parquet",
                table,
                rows[table][shard::4],
            )


def _get_expected_sql(stream) -> str:
    return getattr(final_tables_sql, stream.__name__.upper())


@pytest.mark.parametrize("stream", STREAMED_TABLES)
def test_out_of_order_input_with_restarts_matches_sql(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    """Interrupt the stream twice: before a batch is committed, then after the commit but before Spark checkpoints."""
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    _write_stream_inputs(input_dir, stream, 0)
    stream(spark, input_dir, store_dir, ONE_FILE_PER_BATCH)
    _write_stream_inputs(input_dir, stream, 1, 2, 3)
    for fail_after_commit in (False, True):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patched.setattr(Draft, "commit", _make_failing_commit(fail_after_commit))
            stream(spark, input_dir, store_dir, ONE_FILE_PER_BATCH)

    final_df = stream(spark, input_dir, store_dir, ONE_FILE_PER_BATCH)
    assert Store.at(spark, store_dir).live().notes[LAST_BATCH_KEY] == 3
    assert_matches_sql(final_df, _get_expected_sql(stream), awkward_dir)


@pytest.mark.parametrize(
    "stream", [stream_daily_activity, stream_observer_bursts, stream_photo_matches]
)
def test_batches_above_broadcast_threshold_match_existing_rows(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "512")
    monkeypatch.setattr(stream_tables, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1000)
    for shards in ((0, 1), (2, 3)):
        _write_stream_inputs(tmp_path, stream, *shards)
        final_df = stream(session, tmp_path, tmp_path / "store")
    assert_matches_sql(final_df, _get_expected_sql(stream), awkward_dir)


def _write_sightings_file(
    input_dir, file_name: str, days: list[int], taxon_id: int = 1
):
    rows = [
        make_sighting(
            day, observer_id=7, taxon_id=taxon_id, observed_on=date(1990, 1, day)
        )
        for day in days
    ]
    write_rows(input_dir / "sightings.parquet" / file_name, "sightings", rows)
    return input_dir / "sightings.parquet" / file_name


def test_late_file_with_old_mtime_merges_two_bursts(spark, tmp_path):
    _write_sightings_file(tmp_path, "first", [1, 2, 4, 9])
    assert stream_observer_bursts(spark, tmp_path, tmp_path / "store").count() == 3
    os.utime(_write_sightings_file(tmp_path, "late", [3], taxon_id=2), (1e8, 1e8))
    assert sorted(
        stream_observer_bursts(spark, tmp_path, tmp_path / "store").collect()
    ) == [
        (7, date(1990, 1, 1), date(1990, 1, 4), 4, 2),
        (7, date(1990, 1, 9), date(1990, 1, 9), 1, 1),
    ]


def test_interval_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    store = Store.at(spark, tmp_path / "store")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_activity,
            spark,
            tmp_path,
            store.root,
            Pace(interval="1 second"),
        )
        for batch_id in range(2):
            _write_sightings_file(tmp_path, "_unfinished", [batch_id + 1]).rename(
                tmp_path / "sightings.parquet" / str(batch_id)
            )
            deadline = time.monotonic() + 120
            while (
                store.live().notes.get(LAST_BATCH_KEY) != batch_id
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert future.result().count() == 2


def test_malformed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    stream_dump_upsert(spark, awkward_dir, tmp_path)
    expected_sql = f"SELECT * EXCLUDE (file_name) FROM ({DUMP_REJECTS}) WHERE file_name = 'sightings.csv'"
    assert_matches_sql(
        REJECTED_LINES.read(Store.at(spark, tmp_path).live()), expected_sql, awkward_dir
    )


def test_small_batches_are_compacted_without_rewriting_a_large_part(spark, tmp_path):
    table = StreamTable("numbers", "id bigint")
    with Store.at(spark, tmp_path).draft() as draft:
        table.add(draft, spark.range(100, 50_000))
        (large_part,) = draft.parts(table.name)
        for i in range(9):
            table.add(draft, spark.range(i, i + 1))
        version = draft.commit()
    assert (
        version.parts(table.name)[0] == large_part
        and len(version.parts(table.name)) <= 5
    )
    assert table.read(version).count() == 49_909
    assert sorted(table.read(version, needed=spark.range(8, 109, 50)).collect()) == [
        (8,),
        (108,),
    ]


def test_lookup_with_many_keys_returns_all_matches_and_few_false_positives(
    spark, tmp_path
):
    session = spark.newSession()
    table = StreamTable("numbers", "id bigint")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    with Store.at(session, tmp_path).draft() as draft:
        table.add(draft, session.range(100_000))
        actual_ids = {
            row.id
            for row in table.read(draft, needed=session.range(0, 100_000, 50)).collect()
        }
    assert actual_ids >= set(range(0, 100_000, 50)) and len(actual_ids) < 2200


def test_lookup_with_many_keys_does_not_shuffle_stored_rows(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100_000)
    table = StreamTable("numbers", "id bigint, stored bigint", looked_up_by=["id"])
    with Store.at(shuffling_spark, tmp_path / "my store").draft() as draft:
        for start, end in ((0, 80_000), (80_000, 100_000)):
            table.add(
                draft,
                shuffling_spark.range(start, end).selectExpr("id", "-id AS stored"),
            )
        result_df = table.read(draft, needed=shuffling_spark.range(0, 100_000, 50))
        assert sorted(result_df.collect()) == [(i, -i) for i in range(0, 100_000, 50)]
        exchange_inputs = re.findall(r"Exchange\nInput.*", get_query_plan(result_df))
        assert exchange_inputs and not any(
            "stored" in columns for columns in exchange_inputs
        )
    assert not [
        entry for entry in shuffling_spark.catalog.listTables() if not entry.isTemporary
    ]


def test_compaction_splits_skewed_leading_key_across_files(spark, tmp_path):
    session = spark.newSession()
    table = StreamTable("lines", "dump_id bigint, id bigint")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Store.at(session, tmp_path).draft() as draft:
        for start, end in ((0, 100), (100, 20_000)):
            table.add(
                draft, session.range(start, end).selectExpr("7L AS dump_id", "id")
            )
        rows_per_file = (
            table.read(draft)
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
            .collect()
        )
        assert (
            len(draft.parts(table.name)) == 1
            and max(count for _, count in rows_per_file) < 10_000
        )
