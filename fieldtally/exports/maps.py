"""Export georeferenced sightings as GeoJSON or KML for mapping tools.

Each task writes one complete document, and each sighting appears exactly once across the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import plain_text
from fieldtally.functions.selections import is_located
from fieldtally.operators.sizing import ensure_parallelism
from fieldtally.plans.shared import with_taxon_name
from fieldtally.sources.documents import DocumentFormat, write_documents
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, Tables, open_tables

# Headers and footers for a GeoJSON FeatureCollection (RFC 7946) and a KML 2.2 document.
GEOJSON = DocumentFormat(
    "geojson", '{"type":"FeatureCollection","features":[', "]}", separator=","
)
KML = DocumentFormat(
    "kml",
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<kml xmlns="http://www.opengis.net/kml/2.2"><Document><name>Sightings</name>',
    "</Document></kml>",
)
PLACEMARK = (
    "<Placemark><name>{}</name><description>UUID: {}, Quality: {}, Date: {}</description>"
    "<Point><coordinates>{},{}</coordinates></Point></Placemark>"
)
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def _located_sightings(tables: Tables) -> DataFrame:
    return ensure_parallelism(tables["sightings"].filter(is_located()))


def geojson_point() -> Column:
    """Return a sighting's location as a GeoJSON Point, or null if it is not georeferenced."""
    position = F.array("longitude", "latitude").cast("array<double>")
    return F.when(
        is_located(),
        F.struct(F.lit("Point").alias("type"), position.alias("coordinates")),
    )


def export_geojson(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write georeferenced sightings as Point features, and return each ``feature`` with its parsed fields."""
    features = _located_sightings(open_tables(spark, source)).select(
        F.lit("Feature").alias("type"),
        geojson_point().alias("geometry"),
        F.struct("sighting_uuid", "taxon_id", "quality_grade", "observed_on").alias(
            "properties"
        ),
    )
    folder = output_folder(spark, output_dir)
    write_documents(
        features.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})),
        folder,
        GEOJSON,
    )

    exported_df = spark.read.text(folder).select(
        F.ltrim("value", F.lit(GEOJSON.separator)).alias("feature")
    )
    return (
        exported_df.filter(~F.col("feature").isin(GEOJSON.opening, GEOJSON.closing))
        .withColumn("parsed", F.from_json("feature", features.schema))
        .selectExpr(
            "parsed.properties.sighting_uuid",
            "parsed.geometry.coordinates[0] AS lon",
            "parsed.geometry.coordinates[1] AS lat",
            "parsed.properties.taxon_id",
            "parsed.properties.quality_grade",
            "parsed.properties.observed_on",
            "feature",
        )
    )


def _escape_xml(column: str, default: str = "") -> Column:
    text = F.coalesce(column, F.lit(default))
    for character, entity in XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _placemark() -> Column:
    day, lon, lat = map(plain_text, ("observed_on", "longitude", "latitude"))
    values = [
        _escape_xml("species", "Unknown"),
        _escape_xml("sighting_uuid"),
        _escape_xml("quality_grade"),
        day,
        lon,
        lat,
    ]
    *prefixes, suffix = map(F.lit, PLACEMARK.split("{}"))
    return F.concat_ws(
        "",
        *(part for pair in zip(prefixes, values, strict=True) for part in pair),
        suffix
    )


def export_kml(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write georeferenced sightings as placemarks named after their taxon, and return each ``placemark`` as written."""
    tables = open_tables(spark, source)
    enriched_df = with_taxon_name(_located_sightings(tables), tables)
    placemarks = enriched_df.select("sighting_uuid", _placemark().alias("placemark"))
    write_documents(
        placemarks.select("placemark"), output_folder(spark, output_dir), KML
    )
    return placemarks
