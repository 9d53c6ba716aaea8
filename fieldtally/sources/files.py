"""Utilities for directories and small metadata files on any Hadoop-compatible file system.

Deletion is deliberately restricted: :func:`remove_if_owned` only deletes paths that this process created
through this module, so a mistyped argument or a tampered manifest cannot cause data loss.
"""

import hashlib
import os
import uuid
from contextlib import closing, suppress
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_paths: dict[str, tuple[JavaObject, JavaObject]] = {}


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_ms: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _visible_entries(spark: SparkSession, path: str) -> dict[str, JavaObject]:
    """Map each entry's full path to its ``FileStatus``, skipping hidden entries as Spark does."""
    fs, location = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(location) if fs.exists(location) else []
    entries = {status.getPath().toString(): status for status in statuses}
    return {
        entry: entries[entry]
        for entry in sorted(entries)
        if not base_name(entry).startswith(("_", "."))
    }


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, location = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _resolve_hadoop_path(spark, path)
    return fs.exists(location)


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists. Exports never overwrite existing data."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, location = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(location).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    return [base_name(entry) for entry in _visible_entries(spark, folder)]


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files at or under ``path``, sorted by name."""
    file_infos = []
    for entry, status in _visible_entries(spark, path).items():
        if status.isDirectory():
            file_infos += list_files(spark, entry)
        else:
            file_infos.append(
                FileInfo(entry, status.getLen(), status.getModificationTime())
            )
    return file_infos


def fingerprint(file_infos: list[FileInfo]) -> str:
    """Return a hash of the file metadata that changes whenever a file is added, removed or rewritten."""
    return hashlib.sha256(repr(sorted(map(tuple, file_infos))).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    fs, location = _resolve_hadoop_path(spark, path)
    with closing(fs.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_gzip_start(spark: SparkSession, path: str, length: int) -> bytes:
    """Return the first ``length`` decompressed bytes of a gzip file, without decoding them."""
    fs, location = _resolve_hadoop_path(spark, path)
    with closing(fs.open(location)) as stream:
        return bytes(
            getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream).readNBytes(
                length
            )
        )


def _rename_if_absent(
    fs: JavaObject, temp_location: JavaObject, location: JavaObject
) -> bool:
    """Rename a temp file unless the target exists. Locally, prefer a hard link, as a rename would overwrite."""
    if fs.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(temp_location.toUri().getPath(), location.toUri().getPath())
            return True
    return not fs.exists(location) and fs.rename(temp_location, location)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically; raise ``FileExistsError`` if it already exists."""
    fs, location = _resolve_hadoop_path(spark, path)
    _, temp_location = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_location, False)) as stream:
        stream.write(bytearray(content))
    try:
        if not _rename_if_absent(fs, temp_location, location):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_location, False)
    _owned_paths[path] = fs, location


def reserve_unique_path(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, marked as owned by this process. The caller creates the directory."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_paths[path] = _resolve_hadoop_path(spark, path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; raise ``OSError`` if the target exists or the rename fails."""
    fs, source_location = _resolve_hadoop_path(spark, source)
    _, target_location = _resolve_hadoop_path(spark, target)
    if fs.exists(target_location) or not fs.rename(source_location, target_location):
        raise OSError(f"cannot rename {source} to {target}")


def remove_if_owned(path: str) -> bool:
    """Delete ``path`` and return True if this process created it. Otherwise do nothing and return False."""
    owned_entry = _owned_paths.pop(path, None)
    if owned_entry is None:
        return False
    fs, location = owned_entry
    fs.delete(location, True)
    return True
