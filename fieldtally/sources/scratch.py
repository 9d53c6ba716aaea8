"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

What is written there survives the loss of any executor. It is removed when the process ends.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources import files

_roots: dict[str, str] = {}
_roots_lock = threading.Lock()
_scoped_root: ContextVar[str | None] = ContextVar("short_lived_root", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
    return sc.getCheckpointDir()


def _process_root(spark: SparkSession) -> str:
    with _roots_lock:
        checkpoint_dir = shared_folder(spark)
        if checkpoint_dir not in _roots:
            _roots[checkpoint_dir] = files.reserve_unique_path(
                spark, checkpoint_dir, "fieldtally"
            )
        return _roots[checkpoint_dir]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique scratch path."""
    return f"{_scoped_root.get() or _process_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread allocated in the context, so streams do not accumulate it."""
    root = files.reserve_unique_path(spark, _process_root(spark), "step")
    token = _scoped_root.set(root)
    try:
        yield
    finally:
        _scoped_root.reset(token)
        files.remove_if_owned(root)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return (
        str(output_dir).rstrip("/") if output_dir else scratch_folder(spark, "output")
    )


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame that reads from it."""
    rows.write.parquet(folder, partitionBy=partition_by or None)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return stored.select(rows.columns) if partition_by else stored


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, to truncate lineage and get accurate size statistics."""
    return write_parquet(rows, scratch_folder(rows.sparkSession, purpose))


@atexit.register
def clear_scratch() -> None:
    """Delete this process's scratch space. DataFrames backed by it can no longer be used."""
    with _roots_lock:
        while _roots:
            with suppress(Py4JError, ConnectionError):
                files.remove_if_owned(_roots.popitem()[1])
