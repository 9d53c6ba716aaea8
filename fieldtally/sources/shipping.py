"""Distribute this package to the executors for jobs whose Python workers import it."""

import atexit
import io
from contextlib import suppress
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from fieldtally.sources import files
from fieldtally.sources.scratch import shared_folder

_PACKAGE = Path(__file__).parents[1]

_archives: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Add the package via ``addPyFile``, once per application. If loaded from an archive, it is already distributed."""
    app_id = spark.sparkContext.applicationId
    if app_id in _archives or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    folder = files.reserve_unique_path(spark, shared_folder(spark), "fieldtally-code")
    path = f"{folder}/{files.base_name(folder)}.zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _archives[app_id] = folder


@atexit.register
def _remove_archives() -> None:
    for folder in _archives.values():
        with suppress(Py4JError, ConnectionError):
            files.remove_if_owned(folder)
