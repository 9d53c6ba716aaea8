"""Nightly import: validate a delivery, stage it with its summaries and profile, and publish it atomically.

Tables, summaries and profile are committed in the same version, so a dashboard never shows stale aggregates
alongside new rows. A run that fails or crashes publishes nothing.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fieldtally.ingest.publishing import (
    FINGERPRINT_NOTE,
    NullKeyError,
    stage_profile,
    stage_tables,
)
from fieldtally.ingest.summarising import stage_summaries
from fieldtally.operators.parsing import parse_lines_or_nulls
from fieldtally.plans.monitoring import PROFILE_NOTE
from fieldtally.plans.summaries import SUMMARIES
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.session import run_concurrently
from fieldtally.sources import files
from fieldtally.sources.deliveries import Delivery, archive_name, expected_header_start
from fieldtally.sources.run_log import DEFAULT_LEASE, IMPORT_STATUSES, Run, RunLog
from fieldtally.sources.store import Draft, Store
from fieldtally.sources.tables import open_tables

DEFAULT_MAX_DROP_PCT = 50


class DeliveryRejectedError(ValueError):
    """Raised when a delivery fails validation. ``failure`` is 'header', 'row_drop' or 'malformed'."""

    def __init__(self, failure: str, detail: str):
        super().__init__(f"{failure}: {detail}")
        self.failure = failure


@dataclass
class ImportRun:
    """A single attempt to replace a warehouse's snapshot. Holds the lock from ``begin`` until its end is logged."""

    log: RunLog
    run: Run
    draft: Draft
    row_counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def begin(cls, run_log: RunLog) -> "ImportRun":
        return cls(
            run_log, run_log.begin(), Store.at(run_log.spark, run_log.warehouse).draft()
        )

    def stage(
        self, tables: Mapping[str, DataFrame], summaries: Collection[str]
    ) -> None:
        """Stage the tables, then the summaries and profile derived from them. Nothing is visible to readers yet."""
        spark, draft = self.log.spark, self.draft
        self.row_counts = stage_tables(draft, tables)
        steps = [
            lambda: stage_summaries(draft, open_tables(spark, draft), summaries),
            lambda: stage_profile(draft, draft["sightings"], self.run.id),
        ]
        run_concurrently(spark, lambda step: step(), steps)

    def publish(self, fingerprint: str) -> Run:
        """Commit the staged version and log the run as completed."""
        self.log.confirm_lock(self.run)
        self.draft.commit(**{FINGERPRINT_NOTE: fingerprint, PROFILE_NOTE: self.run.id})
        counts = {f"{name}_count": count for name, count in self.row_counts.items()}
        return self.log.finish(self.run, "completed", **counts)


def _is_up_to_date(run_log: RunLog, fingerprint: str) -> bool:
    """Check whether the live version has this input fingerprint and the latest import attempt completed."""
    last_attempt = run_log.latest(*IMPORT_STATUSES)
    live = Store.at(run_log.spark, run_log.warehouse).live()
    return (
        bool(last_attempt)
        and last_attempt.status == "completed"
        and live.notes.get(FINGERPRINT_NOTE) == fingerprint
    )


def _run_import(
    run_log: RunLog, fingerprint: str, stage_fn: Callable[[ImportRun], None]
) -> Run:
    """Stage and publish the input, or skip it if unchanged. On failure, clean up, log the error and re-raise."""
    if _is_up_to_date(run_log, fingerprint):
        return run_log.skip()
    attempt = ImportRun.begin(run_log)
    try:
        with run_log.renewing(attempt.run), attempt.draft:
            stage_fn(attempt)
            return attempt.publish(fingerprint)
    except BaseException as error:
        run_log.fail(attempt.run, error)
        raise


def check_delivery(
    delivery: Delivery, previous_count: int, max_drop_pct: int = DEFAULT_MAX_DROP_PCT
) -> None:
    """Reject a delivery with a missing file, an invalid header, or a drop in sightings above ``max_drop_pct``."""
    for table in SNAPSHOT_TABLES:
        if not delivery.has_header(table):
            detail = f"{archive_name(table)} is missing or does not begin with {expected_header_start(table)}"
            raise DeliveryRejectedError("header", detail)
    min_count = previous_count * (100 - max_drop_pct) // 100
    if (
        min_count > 0
        and (count := delivery.data_lines("sightings", rebalance=False).count())
        < min_count
    ):
        raise DeliveryRejectedError(
            "row_drop",
            f"{count} sightings were delivered, after {previous_count} last time",
        )


def import_delivery(
    spark: SparkSession,
    delivery_dir: str,
    warehouse: str,
    max_drop_pct: int = DEFAULT_MAX_DROP_PCT,
    lease: timedelta = DEFAULT_LEASE,
) -> Run:
    """Import a directory of four gzipped files into a warehouse, and return the completed or skipped run.

    Raises :class:`DeliveryRejectedError` for an invalid delivery, the underlying Spark error for an unreadable
    archive, and :class:`~fieldtally.sources.run_log.LockError` if another import is running.
    """
    delivery = Delivery(spark, str(delivery_dir))
    run_log = RunLog(spark, str(warehouse), lease)

    def validate_and_stage(attempt: ImportRun) -> None:
        previous_run = run_log.latest("completed")
        check_delivery(
            delivery, previous_run.sightings_count if previous_run else 0, max_drop_pct
        )
        # Malformed lines parse to rows with a null key, which staging detects without a second pass.
        tables = {
            table: parse_lines_or_nulls(delivery.data_lines(table), table)
            for table in SNAPSHOT_TABLES
        }
        try:
            attempt.stage(tables, SUMMARIES)
        except NullKeyError as error:
            raise DeliveryRejectedError(
                "malformed", f"{archive_name(error.table)} has malformed lines"
            ) from error

    return _run_import(run_log, delivery.fingerprint(), validate_and_stage)


def import_parquet(
    spark: SparkSession,
    paths: Mapping[str, str],
    warehouse: str,
    summaries: Collection[str] = tuple(SUMMARIES),
    lease: timedelta = DEFAULT_LEASE,
) -> Run:
    """Import an already typed snapshot. ``paths`` maps ``sightings`` and any other tables to their Parquet paths."""
    tables = {
        name: spark.read.schema(SNAPSHOT_TABLES[name]).parquet(path)
        for name, path in paths.items()
    }
    fingerprint = files.fingerprint(
        [info for path in paths.values() for info in files.list_files(spark, path)]
    )
    run_log = RunLog(spark, str(warehouse), lease)
    return _run_import(
        run_log, fingerprint, lambda attempt: attempt.stage(tables, summaries)
    )
