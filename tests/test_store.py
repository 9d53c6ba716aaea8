from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from fieldtally.sources import files
from fieldtally.sources.scratch import materialize, short_lived_scratch
from fieldtally.sources.store import ConflictError, Store


@pytest.fixture
def store(spark, tmp_path):
    return Store.at(spark, tmp_path)


def _row_counts(version) -> dict[str, int]:
    return {name: df.count() for name, df in version.items()}


def _list_table_folders(tmp_path) -> list[str]:
    return sorted(
        path.name.rpartition("-")[0] for path in (tmp_path / "data").iterdir()
    )


def test_commit_publishes_all_tables_atomically(spark, store):
    with store.draft() as draft:
        draft.write_all({"a": spark.range(1), "b": spark.range(1)})
        pinned_version = draft.commit()
    with store.draft() as draft:
        draft.write_all({"a": spark.range(2), "b": spark.range(2)})
        assert _row_counts(store.live()) == {"a": 1, "b": 1}
        draft.commit()
    assert _row_counts(store.live()) == {"a": 2, "b": 2}
    assert _row_counts(pinned_version) == {"a": 1, "b": 1}


def test_failed_draft_is_rolled_back(spark, store, tmp_path):
    store.publish("a", spark.range(1))
    with pytest.raises(PySparkException), store.draft() as draft:
        draft.write_all(
            {
                "a": spark.range(2),
                "b": spark.range(2).selectExpr("string(raise_error('broken')) AS b"),
            }
        )
    assert _row_counts(store.live()) == {"a": 1}
    assert _list_table_folders(tmp_path) == ["1-a"]


def test_concurrent_drafts_conflict_on_second_commit(spark, store):
    with store.draft() as slow_draft, store.draft() as fast_draft:
        slow_draft.write("a", spark.range(1))
        fast_draft.write("a", spark.range(2))
        fast_draft.commit()
        with pytest.raises(ConflictError):
            slow_draft.commit()
    assert _row_counts(store.live()) == {"a": 2}


def test_timeout_after_successful_commit_preserves_tables(spark, store, monkeypatch):
    create_text = files.create_text

    def create_and_time_out(*args) -> None:
        create_text(*args)
        raise TimeoutError

    monkeypatch.setattr(files, "create_text", create_and_time_out)
    with pytest.raises(TimeoutError):
        store.publish("a", spark.range(2))
    assert _row_counts(store.live()) == {"a": 2}


def test_retention_removes_expired_versions_and_keeps_referenced_tables(
    spark, store, tmp_path
):
    store.publish("kept", spark.range(5))
    for size in (1, 2, 3):
        store.publish("a", spark.range(size))
    assert _list_table_folders(tmp_path) == ["1-kept", "3-a", "4-a"]
    assert _row_counts(store.live()) == {"kept": 5, "a": 3}


def test_orphaned_paths_from_another_process_are_listed_but_not_removed(
    spark, store, tmp_path
):
    orphan_dir = tmp_path / "data" / "1-a-0123"
    orphan_dir.mkdir(parents=True)
    (tmp_path / "data" / "not-a-part").mkdir()
    store.publish("a", spark.range(1))
    assert store.retired_paths() == [str(orphan_dir)]
    assert not files.remove_if_owned(str(orphan_dir)) and orphan_dir.exists()


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    def create_lock_file(writer_id: int) -> None:
        files.create_text(spark, f"{tmp_path}/lock", str(writer_id))

    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(create_lock_file, writer_id) for writer_id in range(8)]
    successful_writers = [
        str(writer_id)
        for writer_id, future in enumerate(futures)
        if not future.exception()
    ]
    assert successful_writers == [(tmp_path / "lock").read_text()]
    assert [path.name for path in tmp_path.iterdir()] == ["lock"]


def test_store_supports_filesystems_without_hard_links(spark, store, monkeypatch):
    monkeypatch.setattr("os.link", Mock(side_effect=PermissionError))
    assert store.publish("a", spark.range(2)).count() == 2
    with pytest.raises(FileExistsError):
        files.create_text(spark, store.manifest_path(1), "")


def test_scratch_files_are_written_to_configured_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_short_lived_scratch_removes_only_its_own_files_on_exit(spark):
    before_df = materialize(spark.range(1), "numbers")
    with short_lived_scratch(spark):
        scoped_paths = materialize(spark.range(2), "numbers").inputFiles()
    after_df = materialize(spark.range(3), "numbers")
    assert scoped_paths and not any(files.exists(spark, path) for path in scoped_paths)
    assert (before_df.count(), after_df.count()) == (1, 3)
