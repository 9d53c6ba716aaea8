"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

COORDINATE = DecimalType(15, 10)

SIGHTINGS = (
    StructType()
    .add("sighting_uuid", StringType(), nullable=False)
    .add("observer_id", LongType())
    .add("latitude", COORDINATE)
    .add("longitude", COORDINATE)
    .add("positional_accuracy", IntegerType())
    .add("taxon_id", LongType())
    .add("quality_grade", StringType())
    .add("observed_on", DateType())
    .add("anomaly_score", DoubleType())
)

PHOTOS = (
    StructType()
    .add("photo_uuid", StringType(), nullable=False)
    .add("photo_id", LongType(), nullable=False)
    .add("sighting_uuid", StringType(), nullable=False)
    .add("observer_id", LongType())
    .add("extension", StringType())
    .add("license", StringType())
    .add("width", ShortType())
    .add("height", ShortType())
    .add("position", ShortType())
)

TAXA = (
    StructType()
    .add("taxon_id", LongType(), nullable=False)
    .add("ancestry", StringType())
    .add("rank_level", DoubleType())
    .add("rank", StringType())
    .add("name", StringType())
    .add("active", BooleanType())
)

OBSERVERS = (
    StructType()
    .add("observer_id", LongType(), nullable=False)
    .add("login", StringType())
    .add("name", StringType())
)

DUMP_LINES = (
    StructType()
    .add("dump_id", LongType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line_text", StringType(), nullable=False)
)

DUMP_LISTINGS = (
    StructType()
    .add("checked_at", TimestampType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("etag", StringType())
    .add("size_bytes", LongType())
)

IMPORT_LOG = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("started_at", TimestampType(), nullable=False)
    .add("finished_at", TimestampType())
    .add("status", StringType(), nullable=False)
    .add("sightings_count", LongType())
    .add("photos_count", LongType())
    .add("taxa_count", LongType())
    .add("observers_count", LongType())
    .add("error_message", StringType())
    .add("duration_seconds", IntegerType())
)

BLITZ_EVENTS = (
    StructType()
    .add("event_id", LongType(), nullable=False)
    .add("title", StringType())
    .add("start_date", DateType())
    .add("end_date", DateType())
    .add("min_lat", COORDINATE)
    .add("max_lat", COORDINATE)
    .add("min_lon", COORDINATE)
    .add("max_lon", COORDINATE)
)

NEAR_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add("radius_km", DoubleType())
    .add("lim", IntegerType())
)

NAME_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("query_text", StringType())
    .add("lim", IntegerType())
)

# The four tables that make up a snapshot, and the intended primary key of each.
SNAPSHOT_TABLES = {
    "sightings": SIGHTINGS,
    "photos": PHOTOS,
    "taxa": TAXA,
    "observers": OBSERVERS,
}
SNAPSHOT_KEYS = {
    "sightings": "sighting_uuid",
    "photos": "photo_id",
    "taxa": "taxon_id",
    "observers": "observer_id",
}

INPUT_TABLES = {
    **SNAPSHOT_TABLES,
    "prior_sightings": SIGHTINGS,
    "dump_lines": DUMP_LINES,
    "dump_listings": DUMP_LISTINGS,
    "import_log": IMPORT_LOG,
    "blitz_events": BLITZ_EVENTS,
    "near_requests": NEAR_REQUESTS,
    "name_requests": NAME_REQUESTS,
}
