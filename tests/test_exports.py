"""Tests for table exports, verified by reading the files back with standard library parsers."""

import csv
import json
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from fieldtally.exports.darwin_core import ARCHIVE_NAMESPACE, TERMS_NAMESPACE
from fieldtally.exports.whole_tables import DELIMITERS, export_table
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.tables import open_tables
from tests.comparing import assert_same_rows

KML_NAMESPACE = "{http://www.opengis.net/kml/2.2}"
PARSERS_BY_TYPE = {
    "string": str,
    "decimal(15,10)": Decimal,
    "double": float,
    "date": date.fromisoformat,
    "boolean": json.loads,
}


def read_csv(path, delimiter: str = ",") -> list[list[str | None]]:
    """Return the header and data rows, reading unquoted empty fields as None."""
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter=delimiter, quoting=csv.QUOTE_NOTNULL))


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    """Return the edge-case tables with sightings split across several partitions, some of them empty."""
    tables = open_tables(spark, awkward_dir)
    return tables.including(
        {"sightings": tables["sightings"].repartition(9, "quality_grade")}
    )


@pytest.fixture(scope="module")
def located(tables):
    return sorted(
        tables["sightings"].dropna(subset=["latitude", "longitude"]).collect()
    )


@pytest.mark.parametrize("file_format", DELIMITERS)
@pytest.mark.parametrize("table", SNAPSHOT_TABLES)
def test_delimited_export_round_trips(spark, tables, tmp_path, table, file_format):
    schema = SNAPSHOT_TABLES[table]
    output_dir = tmp_path / "export"
    parsed_rows = []
    assert_same_rows(
        export_table(spark, tables, file_format, table, output_dir), tables[table]
    )
    parsers = [
        PARSERS_BY_TYPE.get(field.dataType.simpleString(), int) for field in schema
    ]
    for path in output_dir.glob("part-*"):
        header, *rows = read_csv(path, DELIMITERS[file_format])
        assert header == schema.names
        for row in rows:
            parsed_rows.append(
                tuple(
                    None if text is None else parse(text)
                    for parse, text in zip(parsers, row, strict=True)
                )
            )
    assert sorted(map(repr, parsed_rows)) == sorted(
        repr(tuple(row.values())) for row in tables[table].toArrow().to_pylist()
    )


def test_geojson_export_writes_feature_collections_covering_all_located_sightings(
    spark, tables, located, tmp_path
):
    exported_rows = (
        export_table(spark, tables, "geojson", output_dir=tmp_path / "export")
        .orderBy("sighting_uuid")
        .collect()
    )
    documents = [
        json.loads(path.read_text("utf-8"))
        for path in (tmp_path / "export").glob("*.geojson")
    ]
    features = [feature for document in documents for feature in document["features"]]
    expected = [
        {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "coordinates": [float(row.longitude), float(row.latitude)],
            },
            "properties": {
                "sighting_uuid": row.sighting_uuid,
                "taxon_id": row.taxon_id,
                "quality_grade": row.quality_grade,
                "observed_on": row.observed_on and row.observed_on.isoformat(),
            },
        }
        for row in located
    ]
    assert len(documents) > 1 and {document["type"] for document in documents} == {
        "FeatureCollection"
    }
    assert (
        sorted(features, key=lambda feature: feature["properties"]["sighting_uuid"])
        == expected
    )
    assert [json.loads(row.feature) for row in exported_rows] == expected
    assert [row[:-1] for row in exported_rows] == [
        (
            row.sighting_uuid,
            float(row.longitude),
            float(row.latitude),
            row.taxon_id,
            row.quality_grade,
            row.observed_on,
        )
        for row in located
    ]


def test_kml_export_writes_documents_covering_all_located_sightings(
    spark, tables, located, tmp_path
):
    # XML cannot represent the NUL character.
    tables = tables.including(
        {"taxa": tables["taxa"].filter("NOT contains(name, char(0))")}
    )
    exported_rows = export_table(
        spark, tables, "kml", output_dir=tmp_path / "export"
    ).collect()
    documents = [path.read_bytes() for path in (tmp_path / "export").glob("*.kml")]
    placemarks = [
        elem
        for document in documents
        for elem in ElementTree.fromstring(document).iter(f"{KML_NAMESPACE}Placemark")
    ]
    points = sorted(
        (
            elem.findtext(f"{KML_NAMESPACE}description"),
            elem.findtext(f".//{KML_NAMESPACE}coordinates"),
        )
        for elem in placemarks
    )
    assert len(documents) > 1
    assert [point for _, point in points] == [
        f"{row.longitude:.10f},{row.latitude:.10f}" for row in located
    ]
    kml_text = b"".join(documents).decode()
    assert len(exported_rows) == len(located) and all(
        row.placemark in kml_text for row in exported_rows
    )


def test_export_without_located_sightings_writes_one_empty_document(
    spark, empty_dir, tmp_path
):
    for file_format in ("geojson", "kml"):
        assert export_table(
            spark, empty_dir, file_format, output_dir=tmp_path / file_format
        ).isEmpty()
    (geojson_path,), (kml_path,) = (tmp_path / "geojson").glob("part-*"), (
        tmp_path / "kml"
    ).glob("part-*")
    assert json.loads(geojson_path.read_text()) == {
        "type": "FeatureCollection",
        "features": [],
    }
    assert [
        elem.tag.removeprefix(KML_NAMESPACE)
        for elem in ElementTree.parse(kml_path).iter()
    ] == ["kml", "Document", "name"]


def test_archive_descriptor_lists_all_data_files_and_column_terms(
    spark, tables, tmp_path
):
    output_dir = tmp_path / "archive"
    namespaces = {"": ARCHIVE_NAMESPACE}
    export_table(spark, tables, "dwca", output_dir=output_dir)
    core = ElementTree.parse(output_dir / "meta.xml").find("core", namespaces)
    paths = [
        output_dir / location.text
        for location in core.iterfind("files/location", namespaces)
    ]
    terms = {
        int(field.get("index")): field.get("term")
        for field in core.iterfind("field", namespaces)
    }
    assert len(paths) > 1 and paths == sorted(output_dir.glob("*/part-*"))
    assert (
        len(terms) == 11
        and terms[int(core.find("id", namespaces).get("index"))]
        == f"{TERMS_NAMESPACE}occurrenceID"
    )
    for path in paths:
        assert (
            dict(enumerate(TERMS_NAMESPACE + name for name in read_csv(path)[0]))
            == terms
        )
    assert sum(len(read_csv(path)) - 1 for path in paths) == tables["sightings"].count()


def test_export_applies_request_filters_order_and_limit(spark, tables):
    request = "latitude=gt.0&longitude=lt.0&observed_on=lt.2025-06-05&order=observed_on.desc&limit=3"
    latest_df = export_table(spark, tables, "geojson", request=request)
    assert [row.observed_on for row in latest_df.collect()] == 3 * [date(2025, 6, 4)]


@pytest.mark.parametrize(
    ("file_format", "table"), [("csv", "import_log"), ("xlsx", "taxa"), ("kml", "taxa")]
)
def test_export_rejects_unknown_tables_and_unsupported_formats(
    spark, tables, file_format, table
):
    with pytest.raises(ValueError):
        export_table(spark, tables, file_format, table)


@pytest.mark.parametrize("file_format", ["csv", "kml"])
def test_export_does_not_overwrite_existing_directory(
    spark, tables, tmp_path, file_format
):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        export_table(spark, tables, file_format, output_dir=tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


@pytest.mark.parametrize("file_format", ["geojson", "kml"])
def test_map_export_row_count_equals_limit(spark, tables, tmp_path, file_format):
    limited_df = export_table(
        spark,
        tables,
        file_format,
        "sightings",
        tmp_path / "map",
        "order=latitude.desc&limit=40",
    )
    assert limited_df.count() == 40


def test_derived_columns_are_exported_on_request(spark, tables, tmp_path):
    children_df = export_table(
        spark,
        tables,
        "csv",
        "taxa",
        tmp_path / "taxa",
        "parent_id=eq.900",
        derived=True,
    )
    assert {row.parent_id for row in children_df.collect()} == {900}
