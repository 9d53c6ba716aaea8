"""Helpers for writing small test tables and delivery files. Columns omitted from a row default to null."""

import gzip
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fieldtally.schemas import INPUT_TABLES, SNAPSHOT_TABLES


def uuid_of(number: int) -> str:
    return str(uuid.UUID(int=number))


def to_decimal_degrees(value: float | str | None) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 10)


def make_sighting(
    number: int,
    lat: float | str | None = None,
    lon: float | str | None = None,
    **columns,
) -> dict:
    return {
        "sighting_uuid": uuid_of(number),
        "latitude": to_decimal_degrees(lat),
        "longitude": to_decimal_degrees(lon),
        **columns,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> Path:
    """Write every input table as Parquet. Tables are empty unless their rows are provided."""
    for table in INPUT_TABLES:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return folder


def header(table: str) -> str:
    return "\t".join(SNAPSHOT_TABLES[table].names)


def line(table: str, **fields) -> str:
    return "\t".join(
        "" if fields.get(name) is None else str(fields[name])
        for name in SNAPSHOT_TABLES[table].names
    )


def make_valid_files(num_sightings: int) -> dict[str, list[str]]:
    """Return the lines of each file in a valid delivery. Every photo row is duplicated."""
    defaults = {
        "taxon_id": 981,
        "observer_id": 7,
        "quality_grade": "research",
        "observed_on": "2025-06-01",
    }
    rows_by_table = {
        "sightings": [
            make_sighting(number, 10.5, -84, **defaults)
            for number in range(num_sightings)
        ],
        "photos": 2
        * [
            {"photo_uuid": uuid_of(n), "photo_id": n, "sighting_uuid": uuid_of(n)}
            for n in range(3)
        ],
        "taxa": [
            {
                "taxon_id": 981,
                "ancestry": "900/20978",
                "rank": "species",
                "name": "Rana ficta",
            }
        ],
        "observers": [{"observer_id": 7, "login": "newt", "name": ' "N" \\N'}],
    }
    return {
        table: [header(table), *(line(table, **row) for row in rows_by_table[table])]
        for table in rows_by_table
    }


def write_gzip(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{text}\n" for text in lines).encode()))


def write_delivery(folder: Path, files: dict[str, list[str]]) -> Path:
    for table, lines in files.items():
        write_gzip(folder / f"{table}.csv.gz", lines)
    return folder
