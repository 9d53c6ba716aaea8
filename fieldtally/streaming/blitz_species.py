"""Streaming species lists for blitz events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.selections import is_species
from fieldtally.operators.event_match import match_events
from fieldtally.operators.joins import lookup
from fieldtally.sources.store import Draft, Store
from fieldtally.sources.tables import open_tables
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each event and taxon, identified by the highest sighting count."""
    latest = F.max_by(F.struct("*"), "sightings").alias("entry")
    return entries.groupBy("event_id", "taxon_id").agg(latest).select("entry.*")


SPECIES_LISTS = StreamTable(
    "blitz_species",
    "event_id bigint, taxon_id bigint, species string, sightings bigint, "
    "first_day date, first_uuid string, first_observer_id bigint",
    _get_latest_entries,
)


def stream_blitz_species(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the sighting count and first sighting for each event and species.

    The first sighting is the earliest by date, then UUID, so late-arriving data can replace it. Running totals
    are kept in Spark's state store, whose size is bounded by the number of events times the number of taxa.
    """
    tables = open_tables(spark, folder)
    species = (
        tables["taxa"].filter(is_species()).selectExpr("taxon_id", "name AS species")
    )
    sighting_struct = "struct(observed_on AS first_day, sighting_uuid AS first_uuid, observer_id AS first_observer_id)"
    totals = (
        match_events(
            read_file_stream(spark, folder, "sightings", pace), tables["blitz_events"]
        )
        .groupBy("event_id", "taxon_id")
        .agg(
            F.count("*").alias("sightings"),
            F.min(F.expr(sighting_struct)).alias("first"),
        )
    )

    def upsert(draft: Draft, updates: DataFrame) -> None:
        SPECIES_LISTS.add(
            draft,
            lookup(updates, species, "taxon_id", costly=True).select("*", "first.*"),
        )

    return SPECIES_LISTS.read(
        write_stream_to_store(Store.at(spark, store_dir), totals, upsert, pace)
    )
