"""Dated backups of the published tables.

Each backup is a separate store and is complete only once its manifest exists. An interrupted backup is
therefore never restored and never causes a complete one to expire.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources import files
from fieldtally.sources.store import Store, Version
from fieldtally.sources.tables import Source, open_tables

DEFAULT_KEEP = 4
EXPIRED_MARKER = "EXPIRED"

_FOLDER_NAME = re.compile(r"backup-(\d{4}-\d\d-\d\d)-[0-9a-f]+")


def _marker_path(backup: Store) -> str:
    return f"{backup.root}/{EXPIRED_MARKER}"


def _tables_with_partition_columns(
    tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    return {
        name: tables.with_tiles(name) if isinstance(tables, Version) else tables[name]
        for name in tables
    }


def _copy_tables(
    tables: Mapping[str, DataFrame], metadata: Mapping, target: Store
) -> Version:
    """Atomically replace the contents of the target store with the given tables."""
    with target.draft(from_empty=True) as draft:
        draft.write_all(tables)
        return draft.commit(**metadata)


@dataclass(frozen=True)
class Backups:
    """Manages the backups in ``folder``, retaining the ``keep`` most recent."""

    spark: SparkSession
    folder: str
    keep: int = DEFAULT_KEEP

    def __post_init__(self) -> None:
        if self.keep < 1:
            raise ValueError("at least one backup must be kept")

    def _written(self, expired: bool) -> list[tuple[date, Store]]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.folder))
        )
        stores = (
            (
                date.fromisoformat(match[1]),
                Store(self.spark, f"{self.folder}/{match[0]}"),
            )
            for match in matches
        )
        committed = ((day, store) for day, store in stores if store.numbers())
        return [
            (day, store)
            for day, store in committed
            if files.exists(self.spark, _marker_path(store)) == expired
        ]

    def complete(self) -> dict[date, Store]:
        """Return the restorable backups by date, oldest first."""
        return dict(self._written(expired=False))

    def expired_paths(self) -> list[str]:
        """Return the paths of expired backups that have not yet been deleted."""
        return [store.root for _, store in self._written(expired=True)]

    def add(
        self,
        backup_date: date,
        tables: Mapping[str, DataFrame],
        metadata: Mapping | None = None,
    ) -> None:
        """Write a backup and, only once it is committed, expire all but the ``keep`` most recent.

        Expired backups written by this process are deleted. Others are marked as expired and can no longer be
        restored, but their files remain, listed by :meth:`expired_paths`, for storage-level cleanup.
        """
        if backup_date in self.complete():
            raise FileExistsError(
                f"{self.folder} already has a backup of {backup_date}"
            )
        backup_path = files.reserve_unique_path(
            self.spark, self.folder, f"backup-{backup_date.isoformat()}"
        )
        _copy_tables(tables, metadata or {}, Store(self.spark, backup_path))
        for store in list(self.complete().values())[: -self.keep]:
            if not files.remove_if_owned(store.root):
                files.create_text(self.spark, _marker_path(store), "")

    def take(self, source: Source, backup_date: date) -> None:
        """Back up the four snapshot tables as is and, for a warehouse source, everything published with them."""
        tables = open_tables(self.spark, source)
        self.add(
            backup_date,
            {name: tables[name] for name in SNAPSHOT_TABLES}
            | _tables_with_partition_columns(tables.stored),
            tables.notes,
        )

    def restore(self, warehouse: str, backup_date: date | None = None) -> Version:
        """Replace the warehouse's live version with the backup for ``backup_date``, by default the latest."""
        backups = self.complete()
        target_date = backup_date or max(backups, default=None)
        if target_date not in backups:
            raise FileNotFoundError(
                f"{self.folder} has no complete backup"
                + (f" of {backup_date}" if backup_date else "")
            )
        backup = backups[target_date].live()
        return _copy_tables(
            _tables_with_partition_columns(backup),
            backup.notes,
            Store.at(self.spark, warehouse),
        )
