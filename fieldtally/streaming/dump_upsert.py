"""Streaming upsert of dump lines that maintains the latest record for each sighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.ingest.validation import HEADER_LINE
from fieldtally.operators.parsing import malformed_lines, parse_lines
from fieldtally.schemas import SIGHTINGS
from fieldtally.session import run_concurrently
from fieldtally.sources.deliveries import file_name
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable

_KEY, *_VALUES = SIGHTINGS.names
_SIGHTING_COLUMNS = ", ".join(
    f"{column.name} {column.dataType.simpleString()}" for column in SIGHTINGS
)


def _get_latest_sightings(versions: DataFrame) -> DataFrame:
    """Return the latest record for each sighting by dump id, then line number, regardless of arrival order."""
    latest = F.max(F.struct("last_dump_id", "line_no", *_VALUES)).alias("last")
    deduplicated = versions.groupBy(_KEY).agg(
        F.min("first_dump_id").alias("first_dump_id"), latest
    )
    return deduplicated.select("*", "last.*").select(
        *SIGHTINGS.names, "first_dump_id", "last_dump_id", "line_no"
    )


KNOWN_SIGHTINGS = StreamTable(
    "known_sightings",
    f"{_SIGHTING_COLUMNS}, first_dump_id bigint, last_dump_id bigint, line_no bigint",
    _get_latest_sightings,
)
REJECTED_LINES = StreamTable(
    "rejected_lines",
    "dump_id bigint, line_no bigint, reason string, column_name string, line_text string",
)


def _process_batch(draft: Draft, lines: DataFrame) -> None:
    parsed = parse_lines(lines, "sightings", "dump_id", "line_no")
    versions = parsed.selectExpr(
        "*", "dump_id AS first_dump_id", "dump_id AS last_dump_id"
    )
    updates = {
        KNOWN_SIGHTINGS: _get_latest_sightings(versions),
        REJECTED_LINES: malformed_lines(lines, "sightings"),
    }
    run_concurrently(
        lines.sparkSession, lambda table: table.add(draft, updates[table]), updates
    )


def stream_dump_upsert(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming sighting lines into a table, tracking the first and last dump containing each sighting.

    A late-arriving older dump never overwrites newer values, and sightings missing from a newer dump are not
    deleted. Malformed lines are quarantined in the ``rejected_lines`` table.
    """
    lines = read_file_stream(spark, folder, "dump_lines", pace)
    data_lines = lines.filter(
        (F.col("file_name") == file_name("sightings"))
        & (F.col("line_no") != HEADER_LINE)
    )
    return KNOWN_SIGHTINGS.read(
        write_stream_to_store(
            Store.at(spark, store_dir), data_lines, _process_batch, pace
        )
    ).drop("line_no")
