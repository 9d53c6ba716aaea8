"""Stream-stream join of photos to their sightings. Either side can arrive first, with unbounded delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup
from fieldtally.operators.stacking import union_by_name
from fieldtally.session import run_concurrently
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable

_PHOTO_KEY_COLUMNS = "sighting_uuid string, photo_id bigint"
_SIGHTING_DETAIL_COLUMNS = "observer_id bigint, taxon_id bigint, observed_on date"

MATCHES = StreamTable(
    "photo_matches", f"{_PHOTO_KEY_COLUMNS}, {_SIGHTING_DETAIL_COLUMNS}"
)
# Join state: the rows received so far on each side.
SEEN_SIGHTINGS = StreamTable(
    "seen_sightings",
    f"sighting_uuid string, {_SIGHTING_DETAIL_COLUMNS}",
    looked_up_by=["sighting_uuid"],
)
SEEN_PHOTOS = StreamTable(
    "seen_photos", _PHOTO_KEY_COLUMNS, looked_up_by=["sighting_uuid", "photo_id"]
)
# Photos that arrived before their sighting, stored separately so new sightings need not be joined to all photos.
PENDING_PHOTOS = StreamTable(
    "early_photos", _PHOTO_KEY_COLUMNS, looked_up_by=["sighting_uuid"]
)


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    """Update the join state and emit each match once, when the later of its two sides arrives."""
    sightings = batch.filter("photo_id IS NULL")
    photos = batch.filter("photo_id IS NOT NULL").select("sighting_uuid", "photo_id")
    stored_sightings = SEEN_SIGHTINGS.read(draft, needed=photos.select("sighting_uuid"))
    pending_photos = PENDING_PHOTOS.read(
        draft, needed=sightings.select("sighting_uuid")
    )

    deduped_photos = photos.distinct().join(
        SEEN_PHOTOS.read(draft, needed=photos), photos.columns, "left_anti"
    )
    inserts = {SEEN_SIGHTINGS: sightings, SEEN_PHOTOS: deduped_photos}
    new_sightings, new_photos = run_concurrently(
        batch.sparkSession, lambda table: table.add(draft, inserts[table]), inserts
    )
    known_sightings = union_by_name([new_sightings, stored_sightings]).withColumn(
        "arrived", F.lit(True)
    )
    joined = materialize(
        lookup(new_photos, known_sightings, "sighting_uuid", "left"), "tried-photos"
    )
    MATCHES.add(
        draft,
        union_by_name(
            [
                joined.filter("arrived"),
                lookup(pending_photos, new_sightings, "sighting_uuid"),
            ]
        ),
    )
    PENDING_PHOTOS.add(draft, joined.filter("arrived IS NULL"))


def stream_photo_matches(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of photos matched to sightings, deduplicated by sighting and photo ID.

    Each sighting is expected to arrive once. Unmatched photos never expire while waiting for their sighting.
    """
    state_tables = {"sightings": SEEN_SIGHTINGS, "photos": SEEN_PHOTOS}
    stream = union_by_name(
        read_file_stream(spark, folder, name, pace).select(table.schema.names)
        for name, table in state_tables.items()
    )
    return MATCHES.read(
        write_stream_to_store(Store.at(spark, store_dir), stream, _process_batch, pace)
    )
