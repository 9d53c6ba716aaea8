"""Answering whole requests, such as ``taxa?parent_id=eq.900&order=name``, in files of JSON or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.exports.requests import resolve_table
from fieldtally.operators.request_filters import (
    BadRequest,
    Request,
    select_numbered_rows,
    parse_request,
    unescape,
)
from fieldtally.operators.stacking import union_with_label
from fieldtally.session import run_concurrently
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.documents import DocumentFormat, write_documents
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, Tables, open_tables

JSON_ARRAY = DocumentFormat("json", "[", "]", separator=",")

# Default requests, used unless the caller provides its own.
REQUESTS = (
    "taxa?parent_id=eq.900&order=taxon_id.asc",
    "taxa?name=eq.Velmorina%20tessalinda&order=taxon_id.asc",
    "taxa?name=like.*%C3%97*&select=taxon_id,name&order=taxon_id.desc",
    "sightings?taxon_id=eq.981&select=sighting_uuid,observed_on,point&order=observed_on.desc,sighting_uuid.asc",
    "summary_taxon_counts?rank=eq.species&select=taxon_id,name,sighting_count"
    "&order=sighting_count.desc,taxon_id.asc&limit=100",
)
_PARSED_FIELDS = (
    "taxon_id bigint, name string, parent_id bigint, sighting_uuid string, observed_on date, "
    "point struct<coordinates: array<double>>, sighting_count bigint"
)
_WITH_NULLS = {"ignoreNullFields": "false"}


def write_json(rows: DataFrame, folder: str) -> None:
    """Write rows as JSON arrays of objects. Row order is preserved when the files are read in filename order."""
    write_documents(
        rows.select(F.to_json(F.struct("*"), _WITH_NULLS)), folder, JSON_ARRAY
    )


WRITERS = {"csv": write_csv, "json": write_json}


def _parse_request(tables: Tables, request: str) -> tuple[DataFrame, Request]:
    table_name, _, query_string = request.partition("?")
    df = resolve_table(tables, unescape(table_name))
    return df, parse_request(query_string, df.schema)


def _write_result(
    df: DataFrame, request: Request, folder: str, file_format: str
) -> DataFrame:
    result_df = select_numbered_rows(df, request)
    WRITERS[file_format](result_df.orderBy("row_no").drop("row_no"), folder)
    return result_df


def write_response(
    spark: SparkSession,
    source: Source,
    request: str,
    output_dir: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Write the result of one request to a new folder, and return it with ``row_no`` as the first column."""
    if file_format not in WRITERS:
        raise BadRequest(f"unknown format {file_format!r}; choose from {list(WRITERS)}")
    return _write_result(
        *_parse_request(open_tables(spark, source), request),
        output_folder(spark, output_dir),
        file_format,
    )


def api_json_responses(
    spark: SparkSession,
    source: Source,
    requests: Sequence[str] = REQUESTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a JSON response per request, and return each object as ``body`` with the common fields parsed from it.

    All requests are validated before anything is written.
    """
    tables = open_tables(spark, source)
    folder = output_folder(spark, output_dir)
    parsed_requests = {
        number: _parse_request(tables, request)
        for number, request in enumerate(requests, start=1)
    }

    def process_request(number: int) -> DataFrame:
        result_df = _write_result(
            *parsed_requests[number], f"{folder}/request_no={number}", "json"
        )
        return result_df.select(
            "row_no",
            F.to_json(F.struct(*result_df.columns[1:]), _WITH_NULLS).alias("body"),
        )

    bodies = union_with_label(
        dict(
            zip(
                parsed_requests,
                run_concurrently(spark, process_request, parsed_requests),
            )
        ),
        "request_no",
    )
    return bodies.withColumn("parsed", F.from_json("body", _PARSED_FIELDS)).selectExpr(
        *bodies.columns,
        *(
            f"parsed.{name}"
            for name in (
                "taxon_id",
                "name",
                "parent_id",
                "sighting_uuid",
                "observed_on",
            )
        ),
        "parsed.point.coordinates[0] AS point_lon",
        "parsed.point.coordinates[1] AS point_lat",
        "parsed.sighting_count",
    )
