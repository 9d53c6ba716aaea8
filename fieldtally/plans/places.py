"""Radius searches and bounding box reports over sightings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import geodesy
from fieldtally.functions.numbers import total
from fieldtally.functions.selections import Box, degrees, is_research, is_species
from fieldtally.operators.coverage import Coverage
from fieldtally.operators.joins import lookup
from fieldtally.operators.nearby import (
    with_ecef,
    nearest_first,
    nearest_sightings,
    count_within_radius,
    with_distance,
)
from fieldtally.plans.shared import sightings_in, with_photo_count, with_species_id
from fieldtally.presets import STUDY_AREA
from fieldtally.sources.tables import Source, Tables, open_tables

DEFAULT_RADIUS_KM = 10.0
DEFAULT_LIMIT = 100

_MATCH_COLUMNS = ["sighting_uuid", "taxon_id", "quality_grade", "observed_on"]


def sightings_near(
    spark: SparkSession,
    source: Source,
    lat: float = 35.5,
    lon: float = -83.2,
    radius_km: float = DEFAULT_RADIUS_KM,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the nearest sightings within a radius of a point, ordered by ``distance_m`` on the WGS84 ellipsoid.

    A bounding box filter is pushed down to the scan, so distances are computed only for rows inside the box.
    """
    radius_m = min(radius_km * 1000.0, math.pi * geodesy.EQUATORIAL_RADIUS_M)
    is_valid = abs(lat) <= 90 and abs(lon) <= 180 and radius_m >= 0
    boxes = geodesy.bounding_boxes(lat, lon, radius_m) if is_valid else []
    candidates = sightings_in(open_tables(spark, source), *boxes)
    circle_cols = {
        "lat": F.lit(float(lat)),
        "lon": F.lit(float(lon)),
        "radius_m": F.lit(radius_m),
    }
    pairs = with_ecef(
        with_ecef(candidates, "latitude", "longitude").withColumns(circle_cols),
        "lat",
        "lon",
        "from_",
    )
    matches = with_distance(pairs, radius_m).select(*_MATCH_COLUMNS, "distance_m")
    return matches.orderBy(*nearest_first()).limit(max(limit, 0))


def _requested_circles(tables: Tables) -> DataFrame:
    return tables["near_requests"].selectExpr(
        "request_id",
        "lat",
        "lon",
        f"coalesce(radius_km, {DEFAULT_RADIUS_KM}D) * 1000 AS radius_m",
        f"coalesce(lim, {DEFAULT_LIMIT}) AS lim",
    )


def _prefilter_sightings(tables: Tables, circles: DataFrame) -> DataFrame:
    """Filter sightings to grid cells that intersect a search circle, so small batches avoid a full scan."""
    coverage = Coverage.of(circles)
    return coverage.keep(sightings_in(tables, *coverage.boxes()))


def sightings_near_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest sightings for each row of ``near_requests``. Invalid requests produce no rows."""
    tables = open_tables(spark, source)
    circles = _requested_circles(tables).withColumnRenamed("request_id", "circle_id")
    sightings = _prefilter_sightings(tables, circles).select(
        *_MATCH_COLUMNS, "latitude", "longitude"
    )
    matches = nearest_sightings(circles, sightings)
    return matches.select(
        F.col("circle_id").alias("request_id"), *_MATCH_COLUMNS, "distance_m"
    )


def near_species_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sighting count and latest observation date within the radius of each ``near_requests`` row.

    ``species`` and ``top_taxon_id`` use only research-grade, species-level sightings. Requests with the same
    center and radius are deduplicated and computed once.
    """
    tables = open_tables(spark, source)
    circle_keys = ["lat", "lon", "radius_m"]
    requests = _requested_circles(tables).select("request_id", *circle_keys)
    circles = requests.groupBy(circle_keys).agg(F.min("request_id").alias("circle_id"))
    sightings = with_species_id(
        _prefilter_sightings(tables, requests), tables
    ).withColumn("species_id", F.when(is_research(), F.col("species_id")))
    top_species_expr = "max_by(species_id, struct(sightings, ~species_id)) FILTER (WHERE species_id IS NOT NULL)"
    circle_metrics = (
        count_within_radius(circles, sightings, by="species_id")
        .groupBy("circle_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.max("last_observed").alias("last_observed"),
            F.count("species_id").alias("species"),
            F.expr(top_species_expr).alias("top_taxon_id"),
        )
    )
    request_metrics = lookup(
        lookup(requests, circles, circle_keys, "left"),
        circle_metrics,
        "circle_id",
        "left",
    )
    return request_metrics.select("request_id", *circle_metrics.columns[1:]).fillna(
        0, ["sightings", "species"]
    )


def area_extract(
    spark: SparkSession,
    source: Source,
    box: Box = STUDY_AREA,
    lat: float = 10.43,
    lon: float = -83.98,
    radius_deg: float = 0.09,
) -> DataFrame:
    """Return sightings in a bounding box, flagged ``within_radius`` of a point by Euclidean distance in degrees."""
    delta_lat = F.col("latitude") - degrees(lat)
    delta_lon = F.col("longitude") - degrees(lon)
    within_radius = delta_lat * delta_lat + delta_lon * delta_lon <= degrees(
        radius_deg
    ) * degrees(radius_deg)
    return sightings_in(open_tables(spark, source), box).withColumn(
        "within_radius", within_radius
    )


def area_checklist(
    spark: SparkSession, source: Source, box: Box = STUDY_AREA
) -> DataFrame:
    """Count research-grade sightings and their photos by species name within a bounding box."""
    tables = open_tables(spark, source)
    research_sightings = sightings_in(tables, box).filter(is_research())
    species = (
        tables["taxa"].filter(is_species()).selectExpr("taxon_id", "name AS species")
    )
    enriched = with_photo_count(
        lookup(research_sightings, species, "taxon_id"), tables, few=True
    )
    return enriched.groupBy("species").agg(
        F.count("*").alias("sightings"), total("photo_count").alias("photos")
    )
