"""Common DataFrame transformations shared across reports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.selections import Box, is_species
from fieldtally.operators.joins import lookup, bloom_prefilter
from fieldtally.operators.photos import dedupe_photos, photos_per_sighting
from fieldtally.operators.z_order import covering_tiles
from fieldtally.sources.store import TILE, Version
from fieldtally.sources.tables import Tables

UNIQUE_PHOTOS_NOTE = "unique_photos"


def count_by(df: DataFrame, *keys: Column | str, name: str = "sightings") -> DataFrame:
    """Count rows per key. Pre-aggregating before a join leaves one row per key, which avoids skew."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {name}"))


def sum_by(df: DataFrame, *keys: Column | str, name: str = "sightings") -> DataFrame:
    """Sum a count column by coarser grouping keys."""
    return df.groupBy(*keys).agg(F.expr(f"sum({name}) AS {name}"))


def sightings_in(tables: Tables, *boxes: Box) -> DataFrame:
    """Return sightings in any of the bounding boxes. Warehouse reads are pruned to the intersecting tile partitions."""
    if isinstance(tables.stored, Version) and "sightings" in tables.stored:
        tiled = tables.stored.with_tiles("sightings")
        if TILE in tiled.columns:
            tables = tables.including(
                {"sightings": tiled.filter(F.col(TILE).isin(covering_tiles(boxes)))}
            )
    return tables["sightings"].filter(
        reduce(or_, (box.contains_sighting() for box in boxes), F.lit(False))
    )


def unique_photos(tables: Tables, through: str = "sighting_uuid") -> DataFrame:
    """Deduplicate photos by photo ID. Published photos are already unique, so warehouse reads skip the shuffle."""
    return (
        tables["photos"]
        if tables.notes.get(UNIQUE_PHOTOS_NOTE)
        else dedupe_photos(tables["photos"], through)
    )


def with_photo_count(
    sightings: DataFrame, tables: Tables, few: bool = False
) -> DataFrame:
    """Add ``photo_count`` to each sighting. Photos are pre-aggregated to avoid join fan-out.

    Set ``few`` when the sightings are a small subset of the table. Bloom filters then reduce the shuffle to the
    photo rows that reference these sightings, plus any duplicates of those photos, since deduplication may keep
    a row that references a different sighting.
    """
    if few:
        photos = bloom_prefilter(tables["photos"], sightings, "sighting_uuid")
        if not tables.notes.get(UNIQUE_PHOTOS_NOTE):
            photos = bloom_prefilter(tables["photos"], photos, "photo_id")
        tables = tables.including({"photos": photos})
    enriched = sightings.join(
        photos_per_sighting(unique_photos(tables)), "sighting_uuid", "left"
    )
    return enriched.fillna(0, ["photo_count"])


def with_taxon_name(
    df: DataFrame, tables: Tables, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``species``: the taxon name at any rank, or null if ``taxon_id`` is null or has no match in ``taxa``."""
    taxon_names = tables["taxa"].selectExpr("taxon_id", "name AS species")
    return lookup(df, taxon_names, "taxon_id", "left", skewed_like=skewed_like)


def with_login(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    return lookup(
        df, tables["observers"].select("observer_id", "login"), "observer_id", how
    )


def with_species_id(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add ``species_id``: the taxon ID if it matches a species in ``taxa``, otherwise null."""
    species = (
        tables["taxa"]
        .filter(is_species())
        .selectExpr("taxon_id", "taxon_id AS species_id")
    )
    return lookup(df, species, "taxon_id", how)


def observer_label() -> Column:
    return F.expr("coalesce(login, concat('observer_', observer_id))")
