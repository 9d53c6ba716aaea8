"""A warehouse's import run log, which also acts as a lock against concurrent imports.

Each run writes one small file when it starts and another when it ends. Only one process can create the start
file for the next id, and an import may do so only once the previous import has finished or died. On the same
host, process liveness is checked directly. Otherwise a run is considered dead once its lease expires.
"""

import json
import os
import socket
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.schemas import IMPORT_LOG
from fieldtally.session import empty_table
from fieldtally.sources import files

DEFAULT_LEASE = timedelta(minutes=30)
IMPORT_STATUSES = ("running", "completed", "failed")

_RENEWALS_PER_LEASE = 6
_MIN_SLEEP_SECONDS = 0.05


class LockError(RuntimeError):
    """Another import holds, or has taken over, the lock."""


@dataclass(frozen=True)
class Run:
    """A run log record, including the process that wrote it. Timestamps are ISO 8601 strings."""

    id: int
    started_at: str
    status: str
    host: str
    pid: int
    finished_at: str | None = None
    duration_seconds: int | None = None
    sightings_count: int | None = None
    photos_count: int | None = None
    taxa_count: int | None = None
    observers_count: int | None = None
    error_message: str | None = None
    process_start: str | None = None

    def age(self) -> timedelta:
        return _now() - datetime.fromisoformat(self.started_at)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _process_start_time(pid: int) -> str | None:
    """Return a process's start time, used to detect PID reuse, or None if it is not running."""
    with suppress(OSError):
        state, *fields = (
            Path(f"/proc/{pid}/stat").read_text().rpartition(")")[2].split()
        )
        return None if state == "Z" else fields[18]


def _is_other_local_process(run: Run) -> bool:
    """Return whether the run belongs to another process on this host whose liveness can be checked."""
    current_start_time = _process_start_time(os.getpid())
    is_current = (run.pid, run.process_start) == (os.getpid(), current_start_time)
    return (
        bool(current_start_time and run.process_start)
        and run.host == socket.gethostname()
        and not is_current
    )


@dataclass(frozen=True)
class RunLog:
    """The run log of ``warehouse``. Runs whose process cannot be checked expire after ``lease`` with no heartbeat."""

    spark: SparkSession
    warehouse: str
    lease: timedelta = DEFAULT_LEASE

    @property
    def folder(self) -> str:
        return f"{self.warehouse}/log"

    def table(self) -> DataFrame:
        """Return the latest record for each run."""
        if not files.exists(self.spark, self.folder):
            return empty_table(self.spark, IMPORT_LOG)
        entries = self.spark.read.schema(IMPORT_LOG).json(self.folder)
        latest = F.max_by(F.struct(*IMPORT_LOG.names), F.col("finished_at").isNotNull())
        return entries.groupBy("id").agg(latest.alias("run")).select("run.*")

    def latest(self, *statuses: str) -> Run | None:
        """Return the most recent run, optionally filtered by status."""
        return next(
            (
                run
                for run in self.newest_first()
                if not statuses or run.status in statuses
            ),
            None,
        )

    def begin(self) -> Run:
        """Acquire the lock by logging a new run as running."""
        # Choose the id first, so a concurrent import that starts after the lock check collides on the same id.
        run = self._next_run("running")
        lock_holder = self.latest(*IMPORT_STATUSES)
        if lock_holder and lock_holder.status == "running":
            if self._is_alive(lock_holder):
                raise LockError(
                    f"import {lock_holder.id} is still running on {lock_holder.host}"
                )
            self.finish(
                lock_holder,
                "failed",
                error_message="abandoned: a later run took over the lock",
            )
        return self._start(run)

    def skip(self, after_id: int = 0) -> Run:
        """Log a skipped run with an id greater than ``after_id`` and all logged ids. Does not require the lock."""
        while True:
            run = self._next_run("skipped", after_id)
            with suppress(LockError):
                return self._start(
                    replace(run, finished_at=run.started_at, duration_seconds=0)
                )

    @contextmanager
    def renewing(self, run: Run) -> Iterator[None]:
        """Renew the run's lease while the context is active by writing empty heartbeat files named by timestamp."""
        stop_event = threading.Event()

        def renew_lease() -> None:
            previous_path = ""
            while not stop_event.wait(
                max(
                    self.lease.total_seconds() / _RENEWALS_PER_LEASE, _MIN_SLEEP_SECONDS
                )
            ):
                # A failed renewal is retried at the next interval.
                with suppress(Py4JError, OSError):
                    files.create_text(
                        self.spark,
                        path := f"{self._renewals(run)}/{_now().timestamp():.6f}",
                        "",
                    )
                    files.remove_if_owned(previous_path)
                    previous_path = path

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def confirm_lock(self, run: Run) -> None:
        """Raise ``LockError`` if ``run`` was presumed dead and has lost the lock."""
        if self.latest(*IMPORT_STATUSES) != run:
            raise LockError(f"import {run.id} has lost its lock")

    def finish(self, run: Run, status: str, **result_fields) -> Run:
        """Log the end of a run, which releases the lock."""
        duration = int(run.age().total_seconds())
        finished_run = replace(
            run,
            status=status,
            finished_at=_now().isoformat(),
            duration_seconds=duration,
            **result_fields,
        )
        return self._create(finished_run, "2-end")

    def fail(self, run: Run, error: BaseException) -> None:
        """Log a run as failed with the first line of its error, unless a later run has already ended it."""
        if self.latest(*IMPORT_STATUSES) == run:
            self.finish(
                run,
                "failed",
                error_message=str(error).partition("\n")[0] or type(error).__name__,
            )

    def newest_first(self) -> Iterator[Run]:
        """Lazily yield the latest record for each run, newest run first."""
        latest_file_by_id = {
            name.partition("-")[0]: name
            for name in files.list_names(self.spark, self.folder)
        }
        for name in reversed(latest_file_by_id.values()):
            yield Run(
                **json.loads(files.read_text(self.spark, f"{self.folder}/{name}"))
            )

    def _renewals(self, run: Run) -> str:
        return f"{self.warehouse}/leases/{run.id}"

    def _is_alive(self, run: Run) -> bool:
        if _is_other_local_process(run):
            return _process_start_time(run.pid) == run.process_start
        last_heartbeat = max(
            map(float, files.list_names(self.spark, self._renewals(run))), default=0
        )
        return (
            min(
                run.age(), _now() - datetime.fromtimestamp(last_heartbeat, timezone.utc)
            )
            < self.lease
        )

    def _next_run(self, status: str, after_id: int = 0) -> Run:
        latest_run, pid = self.latest(), os.getpid()
        run_id = max(latest_run.id if latest_run else 0, after_id) + 1
        return Run(
            run_id,
            _now().isoformat(),
            status,
            socket.gethostname(),
            pid,
            process_start=_process_start_time(pid),
        )

    def _start(self, run: Run) -> Run:
        return self._create(run, "1-start")

    def _create(self, run: Run, suffix: str) -> Run:
        try:
            files.create_text(
                self.spark,
                f"{self.folder}/{run.id:019d}-{suffix}.json",
                json.dumps(asdict(run)),
            )
        except FileExistsError as error:
            raise LockError(f"another process has logged import {run.id}") from error
        return run
