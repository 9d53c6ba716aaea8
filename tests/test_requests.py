import csv
import json

import pytest

from fieldtally.exports.requests import (
    PAGED_REQUEST,
    execute_request,
    api_paged_export,
    api_sighting_filters,
)
from fieldtally.exports.responses import api_json_responses, write_response
from fieldtally.operators import request_filters
from fieldtally.operators.request_filters import BadRequest
from fieldtally.schemas import INPUT_TABLES
from tests.building import make_sighting, uuid_of, write_tables
from tests.comparing import assert_matches_sql


def _read_csv_rows(folder) -> list[list[str]]:
    (path,) = folder.glob("part-*")
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize(
    ("table", "request_text", "condition"),
    [
        ("sightings", "", "true"),
        (
            "sightings",
            "latitude=gte.10.43&latitude=lt.10.5",
            "latitude >= 10.43 AND latitude < 10.5",
        ),
        (
            "sightings",
            "latitude=gt.10.42999999999&latitude=lt.1e9",
            "latitude >= 10.43",
        ),
        ("sightings", "anomaly_score=lte.0.3", "anomaly_score <= 0.3"),
        (
            "sightings",
            "positional_accuracy=lt.99999999999",
            "positional_accuracy IS NOT NULL",
        ),
        (
            "sightings",
            "quality_grade=not.in.(research,casual)",
            "quality_grade NOT IN ('research', 'casual')",
        ),
        ("sightings", "quality_grade=eq.", "quality_grade = ''"),
        ("sightings", "quality_grade=eq.x' OR '1'='1", "false"),
        ("sightings", "taxon_id=in.()", "false"),
        ("sightings", "taxon_id=not.is.null", "taxon_id IS NOT NULL"),
        (
            "taxa",
            'name=in.("tessalinda, VELMORINA",NULL)',
            "name IN ('tessalinda, VELMORINA', 'NULL')",
        ),
        ("taxa", "name=eq.<%26amp;>", "name = '<&amp;>'"),
        ("taxa", "name=eq.Velmorina%20tessalinda", "name = 'Velmorina tessalinda'"),
        ("taxa", "n%61me=ilike.%C3%89", "name = 'é'"),
        ("taxa", "parent_id=eq.900", "regexp_matches(ancestry, '(^|/)0*900$')"),
        ("sightings", "point=is.null", "latitude IS NULL OR longitude IS NULL"),
        ("taxa", "name=like.%morin%", "name LIKE '%morin%'"),
        ("taxa", "name=like.%dae", "name LIKE '%dae'"),
        ("taxa", "name=like.*\\", "ends_with(name, '\\')"),
        ("taxa", "name=ilike.É", "name = 'é'"),
        ("taxa", "active=not.is.false", "active IS NOT FALSE"),
        (
            "import_log",
            "started_at=gte.2026-04-15T08:00:00",
            "started_at >= TIMESTAMPTZ '2026-04-15 08:00:00+00'",
        ),
    ],
)
def test_request_filter_matches_sql_predicate(
    spark, awkward_dir, table, request_text, condition
):
    result_df = execute_request(spark, awkward_dir, table, request_text).select(
        INPUT_TABLES[table].names
    )
    assert_matches_sql(
        result_df, f"SELECT * FROM {table} WHERE {condition}", awkward_dir
    )


def test_request_supports_summary_tables(spark, awkward_dir):
    result_df = execute_request(
        spark,
        awkward_dir,
        "summary_taxa",
        "order=sighting_count.desc&limit=1&select=taxon_id",
    )
    assert result_df.collect() == [(981,)]


@pytest.mark.parametrize(
    "request_text",
    [
        "colour=eq.green",
        "select=taxon_id,colour",
        "order=colour",
        "order=taxon_id.sideways",
        "taxon_id",
        "taxon_id=about.981",
        "taxon_id=eq.frog",
        "taxon_id=like.98*",
        "taxon_id=is.true",
        "taxon_id=in.981",
        "latitude=gt.NaN",
        "observed_on=eq.2025-02-30",
        "limit=-1",
    ],
)
def test_invalid_request_is_rejected_before_writing_output(
    spark, awkward_dir, tmp_path, request_text
):
    with pytest.raises(BadRequest):
        api_sighting_filters(
            spark, awkward_dir, ["taxon_id=eq.981", request_text], tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_each_request_is_written_with_its_own_columns(spark, awkward_dir, tmp_path):
    requests = [
        "taxon_id=eq.981&select=taxon_id&limit=2",
        "taxon_id=eq.12345&select=latitude,longitude",
    ]
    assert api_sighting_filters(
        spark, awkward_dir, requests, tmp_path
    ).collect() == 2 * [(1, 981, None, None)]
    assert _read_csv_rows(tmp_path / "request_no=1") == [["taxon_id"], ["981"], ["981"]]
    assert _read_csv_rows(tmp_path / "request_no=2") == [["latitude", "longitude"]]


def test_exported_pages_match_limit_offset_pagination(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(request_filters, "SHALLOW_PAGE_END", 500)
    exported_df = api_paged_export(
        spark, awkward_dir, page_rows=500, output_dir=tmp_path / "pages"
    )
    exported_rows = exported_df.orderBy("row_offset").collect()
    assert {row.page_no for row in exported_rows} == {1, 2, 3}
    for page_no in (1, 2, 3):
        header, *csv_rows = _read_csv_rows(tmp_path / "pages" / f"page_no={page_no}")
        request = f"{PAGED_REQUEST}&limit=500&offset={500 * (page_no - 1)}"
        page_df = execute_request(spark, awkward_dir, "sightings", request)
        page_uuids = [
            row.sighting_uuid for row in exported_rows if row.page_no == page_no
        ]
        assert header == page_df.columns
        assert (
            [row[0] for row in csv_rows]
            == [row.sighting_uuid for row in page_df.collect()]
            == page_uuids
        )


def _read_json_rows(folder) -> list[dict]:
    return [
        row
        for path in sorted(folder.glob("*.json"))
        for row in json.loads(path.read_text("utf-8"))
    ]


def test_json_files_contain_response_bodies_in_order(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    responses_df = api_json_responses(session, sample_dir, output_dir=tmp_path)
    rows = responses_df.orderBy("row_no").collect()
    for request_no in range(1, 6):
        bodies = [json.loads(row.body) for row in rows if row.request_no == request_no]
        assert (
            bodies and _read_json_rows(tmp_path / f"request_no={request_no}") == bodies
        )
    assert len(list(tmp_path.glob("request_no=4/*.json"))) > 1
    expected_sql = """SELECT row_number() OVER (ORDER BY observed_on DESC NULLS FIRST, sighting_uuid) AS row_no,
        sighting_uuid, observed_on, if(latitude IS NULL, NULL, longitude)::DOUBLE AS point_lon
        FROM sightings WHERE taxon_id = 981"""
    frogs_df = responses_df.filter("request_no = 4").select(
        "row_no", "sighting_uuid", "observed_on", "point_lon"
    )
    assert_matches_sql(frogs_df, expected_sql, sample_dir)


def test_json_and_csv_responses_handle_nulls_points_and_pagination(spark, tmp_path):
    source = write_tables(
        tmp_path,
        sightings=[
            make_sighting(1),
            make_sighting(2, 1.5, -2),
            make_sighting(3, 1),
            make_sighting(4),
        ],
    )
    page_query = (
        "sightings?select=sighting_uuid,point&order=sighting_uuid&offset=1&limit=2"
    )
    empty_query = "summary_density_grid?limit=0"
    for name, request, file_format in [
        ("a", page_query, "json"),
        ("b", page_query, "csv"),
        ("c", empty_query, "json"),
    ]:
        write_response(spark, source, request, tmp_path / name, file_format)
    assert _read_json_rows(tmp_path / "a") == [
        {
            "sighting_uuid": uuid_of(2),
            "point": {"type": "Point", "coordinates": [-2, 1.5]},
        },
        {"sighting_uuid": uuid_of(3), "point": None},
    ]
    point = '{"type":"Point","coordinates":[-2.0,1.5]}'
    assert _read_csv_rows(tmp_path / "b") == [
        ["sighting_uuid", "point"],
        [uuid_of(2), point],
        [uuid_of(3), ""],
    ]
    assert [
        json.loads(path.read_text()) for path in (tmp_path / "c").glob("*.json")
    ] == [[]]
    with pytest.raises(BadRequest, match="unknown table"):
        write_response(spark, source, "birds?limit=1")
