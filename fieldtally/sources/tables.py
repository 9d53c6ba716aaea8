"""Resolve a job's source into tables.

Every job takes a *source*, which is one of:

* the path of a directory containing a ``<table>.parquet`` file or directory per table;
* the path of a warehouse that an import has published to. Its live version is pinned when it is opened, so
  a job never mixes two snapshots, and its stored summaries are reused rather than recomputed;
* a mapping from table names to DataFrames, or an existing :class:`Tables` instance.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import INPUT_TABLES
from fieldtally.sources import files
from fieldtally.sources.run_log import RunLog
from fieldtally.sources.store import Store, Version


@dataclass(frozen=True)
class Tables:
    """Resolves tables by name from ``stored``, falling back to the plain Parquet tables in ``folder``."""

    spark: SparkSession
    stored: Mapping[str, DataFrame]
    notes: Mapping = field(default_factory=dict)
    folder: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Input tables have exactly their declared columns, regardless of the source."""
        if name in self.stored or self.folder is None:
            table = self.stored[name]
            return (
                table.selectExpr(*INPUT_TABLES[name].names)
                if name in INPUT_TABLES
                else table
            )
        path = table_path(self.folder, name)
        if name == "import_log" and not files.exists(self.spark, path):
            run_log = RunLog(self.spark, self.folder)
            if self.stored or run_log.latest():
                return run_log.table()
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(path)

    def including(self, overrides: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy with the given tables added or replaced."""
        return replace(self, stored=ChainMap(overrides, self.stored))

    def inputs_only(self) -> "Tables":
        """Return a copy without the stored derived tables, forcing them to be recomputed."""
        return replace(
            self,
            stored={
                name: self.stored[name] for name in self.stored if name in INPUT_TABLES
            },
        )


Source = str | Tables | Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    if isinstance(source, Tables):
        return source
    if isinstance(source, Version):
        return Tables(spark, source, source.notes)
    if isinstance(source, Mapping):
        return Tables(spark, source)
    live_version = Store(spark, str(source)).live()
    return Tables(spark, live_version, live_version.notes, str(source))
