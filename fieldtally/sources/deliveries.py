"""Reader for a delivery: a folder with one gzipped, tab-separated file per table.

Gzip is not splittable, so each file is read by a single task. ``sightings.csv.gz`` may therefore also be a folder
of gzipped part files, which are logically concatenated in name order and read in parallel.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.session import empty_table
from fieldtally.sources import files

# Repartition the lines when a part file exceeds this size, so that the task reading it only has to decompress.
LARGE_PIECE_BYTES = 64 * 2**20

_LINES = StructType().add("line_text", StringType())
_ROW_IN_TASK_MASK = 2**33 - 1


def file_name(table: str) -> str:
    return f"{table}.csv"


def archive_name(table: str) -> str:
    return f"{file_name(table)}.gz"


def expected_header_start(table: str) -> str:
    """Return the required header prefix: only the first column name, as the source has renamed others before."""
    return SNAPSHOT_TABLES[table].names[0]


@dataclass(frozen=True)
class Delivery:
    """The delivered files in ``folder``. The file listing is cached on first access."""

    spark: SparkSession
    folder: str

    @cached_property
    def pieces(self) -> dict[str, list[files.FileInfo]]:
        """The part files of each table; empty for a table that was not delivered."""
        paths = {
            table: f"{self.folder}/{archive_name(table)}" for table in SNAPSHOT_TABLES
        }
        return {
            table: files.list_files(self.spark, path) for table, path in paths.items()
        }

    def fingerprint(self) -> str:
        return files.fingerprint(
            [part for parts in self.pieces.values() for part in parts]
        )

    def has_header(self, table: str) -> bool:
        """Check the header against the raw bytes, because Spark's line reader would strip a byte order mark."""
        expected = expected_header_start(table).encode()
        parts = self.pieces[table]
        return (
            bool(parts)
            and files.read_gzip_start(self.spark, parts[0].path, len(expected))
            == expected
        )

    def data_lines(self, table: str, rebalance: bool = True) -> DataFrame:
        """Read all lines after the header as ``line_text``, including blank ones. Fails on a corrupt archive."""
        parts = self.pieces[table]
        if not parts:
            return empty_table(self.spark, _LINES)

        def read_lines(paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(_LINES).options(
                lineSep="\n", ignoreCorruptFiles=False
            )
            return reader.text(paths).withColumn(
                "place", F.monotonically_increasing_id()
            )

        first_path, *remaining_paths = (part.path for part in parts)
        lines_df = read_lines([first_path]).filter(f"place & {_ROW_IN_TASK_MASK} != 0")
        if remaining_paths:
            lines_df = lines_df.union(read_lines(remaining_paths))
        if rebalance and max(part.size for part in parts) > LARGE_PIECE_BYTES:
            lines_df = lines_df.repartition("place")
        return lines_df.drop("place")
