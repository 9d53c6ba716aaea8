"""A versioned store of Parquet tables with atomic multi-table commits.

Tables are written to new directories under ``data/``. A numbered manifest under ``versions/`` lists the
directories of one version, and the highest number is live. Creating the manifest is the atomic commit: readers
see either all old tables or all new ones, and a writer that fails before then leaves no visible changes.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.session import empty_table, run_concurrently
from fieldtally.sources import files
from fieldtally.sources.scratch import output_folder

# Tables with this column are partitioned by it, so it is stored in directory names rather than in data files.
TILE = "tile"

_PART_NAME = re.compile(r"(?P<version>\d+)-.+-[0-9a-f]+")


class ConflictError(RuntimeError):
    """Another writer committed a version after this draft was created."""


@dataclass
class Version(Mapping[str, DataFrame]):
    """A consistent snapshot of the tables. ``notes`` holds the metadata committed with them."""

    store: "Store"
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self.tables))

    def __len__(self) -> int:
        return len(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, self.parts(name))

    def parts(self, name: str) -> list[str]:
        """Return a table's part directories, oldest first, or an empty list if the table does not exist."""
        return self.tables[name]["parts"] if name in self else []

    def part_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each part of a table."""
        return [
            files.total_size(self.store.spark, self.store.part_path(part))
            for part in self.parts(name)
        ]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of a table."""
        spark = self.store.spark
        schema = self.schema(name)
        if not parts:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(
            *map(self.store.part_path, parts), recursiveFileLookup=True
        )

    def with_tiles(self, name: str) -> DataFrame:
        """Read a table, exposing ``TILE`` for partition pruning if the table is a single part partitioned by it."""
        if len(self.parts(name)) != 1:
            return self[name]
        return self.store.spark.read.schema(self.schema(name)).parquet(
            *map(self.store.part_path, self.parts(name))
        )


def write_part(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, partitionBy=TILE if TILE in rows.columns else None)


@dataclass
class Draft(Version):
    """A staged, uncommitted version. As a context manager, it deletes staged data on exit unless committed."""

    staged: list[str] = field(default_factory=list)

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_) -> None:
        while self.staged:
            files.remove_if_owned(self.staged.pop())

    def declare(self, name: str, schema: StructType, parts: Sequence[str] = ()) -> None:
        """Register a table backed by existing parts. With no parts, the table is empty."""
        self.tables[name] = {"schema": schema.jsonValue(), "parts": list(parts)}

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables from the next version."""
        for name in names:
            self.tables.pop(name, None)

    def write(
        self,
        name: str,
        rows: DataFrame,
        keeping: Sequence[str] = (),
        writer: Callable[[DataFrame, str], None] = write_part,
    ) -> DataFrame:
        """Stage a table as the existing parts in ``keeping`` followed by ``rows``; return the newly written rows."""
        folder = files.reserve_unique_path(
            self.store.spark, f"{self.store.root}/data", f"{self.number}-{name}"
        )
        part = files.base_name(folder)
        self.staged.append(folder)
        writer(rows, folder)
        self.declare(name, rows.drop(TILE).schema, [*keeping, part])
        return self.read(name, [part])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` as an append to a table and return the newly written rows."""
        return self.write(name, rows, keeping=self.parts(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage independent tables concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )

    def commit(self, **notes) -> Version:
        """Atomically publish the staged tables, then delete expired paths owned by this process."""
        store = self.store
        version = Version(store, self.number, dict(self.tables), self.notes | notes)
        manifest = json.dumps({"tables": version.tables, "notes": version.notes})
        conflict = ConflictError(
            f"another writer has published version {self.number} of {store.root}"
        )
        if max(store.numbers(), default=0) >= self.number:
            raise conflict
        # After any error other than a conflict the manifest may exist, so the staged data must not be deleted.
        staged, self.staged = self.staged, []
        try:
            files.create_text(store.spark, store.manifest_path(self.number), manifest)
        except FileExistsError as error:
            self.staged = staged
            raise conflict from error
        for path in store.retired_paths():
            files.remove_if_owned(path)
        return version


@dataclass(frozen=True)
class Store:
    """A versioned table store at ``root``. Retains ``grace_versions`` previous versions for in-flight readers."""

    spark: SparkSession
    root: str
    grace_versions: int = 1

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Return the store at ``root`` if given, otherwise a new store in this process's scratch space."""
        return cls(spark, output_folder(spark, root))

    def manifest_path(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:012d}.json"

    def part_path(self, part: str) -> str:
        return f"{self.root}/data/{part}"

    def numbers(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/versions")
        return [int(name.removesuffix(".json")) for name in names]

    def version(self, version_number: int) -> Version:
        return Version(
            self,
            version_number,
            **json.loads(
                files.read_text(self.spark, self.manifest_path(version_number))
            ),
        )

    def live(self) -> Version:
        """Return the latest version, or an empty version if nothing has been committed."""
        version_numbers = self.numbers()
        return self.version(version_numbers[-1]) if version_numbers else Version(self)

    def draft(self, from_empty: bool = False) -> Draft:
        """Create a draft of the next version. It inherits the live tables and notes unless ``from_empty`` is set."""
        live_version = self.live()
        if from_empty:
            return Draft(self, live_version.number + 1)
        return Draft(
            self, live_version.number + 1, live_version.tables, live_version.notes
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single table and return its committed contents."""
        with self.draft() as draft:
            stored = draft.write(name, rows)
            draft.commit()
        return stored

    def retired_paths(self) -> list[str]:
        """Return paths that are safe to delete: expired versions and staged data that can no longer be committed.

        A commit deletes those written by this process. The rest are left to storage-level cleanup.
        """
        version_numbers = self.numbers()
        if not version_numbers:
            return []
        retained_numbers = version_numbers[-1 - self.grace_versions :]
        retained_versions = [self.version(number) for number in retained_numbers]
        referenced_parts = {
            part
            for version in retained_versions
            for name in version
            for part in version.parts(name)
        }
        expired_manifests = [
            self.manifest_path(number)
            for number in version_numbers
            if number not in retained_numbers
        ]
        part_matches = filter(
            None,
            map(
                _PART_NAME.fullmatch, files.list_names(self.spark, f"{self.root}/data")
            ),
        )
        candidate_parts = [
            match[0]
            for match in part_matches
            if int(match["version"]) <= version_numbers[-1]
        ]
        return expired_manifests + [
            self.part_path(part)
            for part in candidate_parts
            if part not in referenced_parts
        ]
