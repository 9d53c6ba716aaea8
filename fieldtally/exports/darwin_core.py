"""Export all sightings as a Darwin Core occurrence archive, the format that biodiversity data portals ingest."""

from typing import NamedTuple
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.joins import lookup
from fieldtally.operators.sizing import ensure_parallelism
from fieldtally.plans.shared import with_login
from fieldtally.sources import files
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, open_tables

DATA_FOLDER = "occurrence"
DESCRIPTOR_FILE = "meta.xml"

# XML namespaces defined by the Darwin Core standard.
ARCHIVE_NAMESPACE = "http://rs.tdwg.org/dwc/text/"
TERMS_NAMESPACE = "http://rs.tdwg.org/dwc/terms/"


class Field(NamedTuple):
    """A Darwin Core term, its SQL expression, and its column name in the returned DataFrame."""

    term: str
    value: str
    column: str


# Occurrence fields in file column order. The first is the record identifier.
FIELDS = (
    Field("occurrenceID", "sighting_uuid", "occurrence_id"),
    Field("basisOfRecord", "'HumanObservation'", "basis_of_record"),
    Field("eventDate", "observed_on", "event_date"),
    Field("decimalLatitude", "latitude", "decimal_latitude"),
    Field("decimalLongitude", "longitude", "decimal_longitude"),
    Field(
        "coordinateUncertaintyInMeters",
        "positional_accuracy",
        "coordinate_uncertainty_in_meters",
    ),
    Field("scientificName", "name", "scientific_name"),
    Field("taxonRank", "rank", "taxon_rank"),
    Field("occurrenceStatus", "'present'", "occurrence_status"),
    Field("recordedBy", "login", "recorded_by"),
    Field("occurrenceRemarks", "quality_grade", "occurrence_remarks"),
)


def build_descriptor(data_files: list[str]) -> str:
    """Build the XML descriptor listing the occurrence files, their CSV dialect and the column-to-term mapping."""
    archive = ElementTree.Element("archive", xmlns=ARCHIVE_NAMESPACE)
    core = ElementTree.SubElement(
        archive,
        "core",
        encoding="UTF-8",
        fieldsTerminatedBy=",",
        linesTerminatedBy="\\n",
        fieldsEnclosedBy='"',
        ignoreHeaderLines="1",
        rowType=f"{TERMS_NAMESPACE}Occurrence",
    )
    locations = ElementTree.SubElement(core, "files")
    for path in data_files:
        ElementTree.SubElement(locations, "location").text = path
    ElementTree.SubElement(core, "id", index="0")
    for index, field in enumerate(FIELDS):
        ElementTree.SubElement(
            core, "field", index=str(index), term=TERMS_NAMESPACE + field.term
        )
    ElementTree.indent(archive)
    return (
        ElementTree.tostring(archive, encoding="UTF-8", xml_declaration=True).decode()
        + "\n"
    )


def export_darwin_core(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every sighting as an occurrence, and return the occurrences read back from the output.

    The descriptor is written last, so its presence marks the archive as complete.
    """
    tables = open_tables(spark, source)
    folder = output_folder(spark, output_dir)
    sightings = ensure_parallelism(tables["sightings"])
    taxa = tables["taxa"].select("taxon_id", "name", "rank")
    enriched_df = lookup(
        with_login(sightings, tables), taxa, "taxon_id", "left", skewed_like=sightings
    )
    occurrences = enriched_df.selectExpr(
        *(f"{field.value} AS {field.term}" for field in FIELDS)
    )

    exported_df = write_csv(occurrences, f"{folder}/{DATA_FOLDER}")
    data_files = [
        f"{DATA_FOLDER}/{name}"
        for name in files.list_names(spark, f"{folder}/{DATA_FOLDER}")
    ]
    files.create_text(
        spark, f"{folder}/{DESCRIPTOR_FILE}", build_descriptor(data_files)
    )
    return exported_df.toDF(*(field.column for field in FIELDS))
