"""Joined extracts for downstream analysis, and photo download URLs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import day_literal
from fieldtally.functions.selections import is_research, is_species
from fieldtally.operators.joins import lookup
from fieldtally.plans.shared import unique_photos, with_login, with_photo_count
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, open_tables

# Base URL of the photo server, and the sizes available for each photo.
PHOTO_BASE_URL = "https://photos.example.org/photos"
PHOTO_SIZES = ("square", "small", "medium", "large", "original")

_BASE_COLUMNS = ["sighting_uuid", "observed_on", "latitude", "longitude"]


def export_named_sightings(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write research-grade, species-level sightings with their scientific names as CSV."""
    tables = open_tables(spark, source)
    species = (
        tables["taxa"]
        .filter(is_species())
        .selectExpr("taxon_id", "name AS species_name", "rank")
    )
    enriched_df = lookup(tables["sightings"].filter(is_research()), species, "taxon_id")
    extract = enriched_df.select(
        *_BASE_COLUMNS, "quality_grade", "species_name", "rank"
    )
    return write_csv(extract, output_folder(spark, output_dir))


def export_photo_counts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Write recent sightings that have a matching observer as CSV, with the observer login and photo count."""
    tables = open_tables(spark, source)
    recent_df = with_login(
        tables["sightings"].filter(F.col("observed_on") >= day_literal(since)),
        tables,
        "inner",
    )
    extract = with_photo_count(recent_df, tables).select(
        *_BASE_COLUMNS, "login", "photo_count"
    )
    return write_csv(extract, output_folder(spark, output_dir))


def photo_urls(
    spark: SparkSession, source: Source, base_url: str = PHOTO_BASE_URL
) -> DataFrame:
    """Return each photo's URL for every size. URLs are null if the photo has no file extension."""
    photos = unique_photos(open_tables(spark, source), through="license")
    url_prefix = F.concat(F.lit(f"{base_url}/"), F.col("photo_id").cast("string"))
    extension = F.expr("nullif(extension, '')")
    urls = (
        F.concat(url_prefix, F.lit(f"/{size}."), extension).alias(f"{size}_url")
        for size in PHOTO_SIZES
    )
    return photos.select("photo_id", "sighting_uuid", "license", *urls)
