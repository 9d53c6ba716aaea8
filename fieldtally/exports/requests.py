"""Extracts defined using the request syntax of :mod:`fieldtally.operators.request_filters`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.exports.maps import geojson_point
from fieldtally.operators.parsing import finalize_table
from fieldtally.operators.photos import DEDUPE_ORDER
from fieldtally.operators.ranking import number_rows
from fieldtally.operators.request_filters import (
    BadRequest,
    parse_request,
    select_rows,
    total_order,
)
from fieldtally.operators.stacking import union_with_label
from fieldtally.plans.shared import unique_photos
from fieldtally.plans.summaries import SUMMARIES, stored_name, get_summary
from fieldtally.schemas import INPUT_TABLES
from fieldtally.session import run_concurrently
from fieldtally.sources.delimited import write_csv
from fieldtally.sources.scratch import output_folder
from fieldtally.sources.tables import Source, Tables, open_tables

# A summary can be referenced by its stored table name or by the name of the job that builds it.
SUMMARY_NAMES = {stored_name(name): name for name in SUMMARIES} | {
    "summary_taxon_counts": "taxa",
    "summary_observer_counts": "observers",
    "summary_density_grid": "grid",
}

_SIGHTING_COLUMNS = "select=sighting_uuid,taxon_id,observed_on,latitude,longitude"

# Default requests, used unless the caller provides its own.
SIGHTING_REQUESTS = (
    f"taxon_id=eq.981&quality_grade=eq.research&{_SIGHTING_COLUMNS}",
    f"quality_grade=neq.casual&positional_accuracy=lt.100&{_SIGHTING_COLUMNS}",
    f"observed_on=gte.2025-01-01&observed_on=lte.2025-12-31&{_SIGHTING_COLUMNS}",
    f"quality_grade=in.(research,needs_id)&latitude=gt.50&{_SIGHTING_COLUMNS}",
    f"latitude=is.null&{_SIGHTING_COLUMNS}",
)
NAME_REQUESTS = (
    "name=like.*morin*&select=taxon_id,name,rank",
    "name=ilike.*BRA*&select=taxon_id,name,rank",
    "name=like.V_l*&select=taxon_id,name,rank",
    "name=ilike.*IDAE&rank=eq.family&active=is.true&select=taxon_id,name,rank",
)
PAGED_REQUEST = "quality_grade=eq.research&order=observed_on.desc&select=sighting_uuid,observed_on,taxon_id"
PAGE_ROWS = 50_000


def resolve_table(tables: Tables, name: str) -> DataFrame:
    """Return a summary or published table by name. Tables include derived columns; sightings add a GeoJSON ``point``."""
    if name in SUMMARY_NAMES:
        return get_summary(tables, SUMMARY_NAMES[name])
    if name not in INPUT_TABLES and name not in tables.stored:
        raise BadRequest(f"unknown table {name!r}")
    if name == "photos":
        return unique_photos(tables, DEDUPE_ORDER[-1]).drop("copies")
    df = finalize_table(tables[name], name)
    return df.withColumn("point", geojson_point()) if name == "sightings" else df


def execute_request(
    spark: SparkSession, source: Source, table: str, request: str
) -> DataFrame:
    """Run a request against a table, including its derived columns, or a summary such as ``summary_taxa``.

    Use ``limit`` and ``offset`` to fetch any single page of :func:`api_paged_export`.
    """
    return select_rows(resolve_table(open_tables(spark, source), table), request)


def api_sighting_filters(
    spark: SparkSession,
    source: Source,
    requests: Sequence[str] = SIGHTING_REQUESTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the sightings matching each request as CSV, and return their union labelled with ``request_no``.

    All requests are validated before anything is written. Each request's predicates are pushed down to its own scan.
    """
    sightings = open_tables(spark, source)["sightings"]
    folder = output_folder(spark, output_dir)
    results = {
        number: select_rows(sightings, request)
        for number, request in enumerate(requests, start=1)
    }
    run_concurrently(
        spark,
        lambda number: write_csv(results[number], f"{folder}/request_no={number}"),
        results,
    )
    return union_with_label(results, "request_no")


def api_name_filters(
    spark: SparkSession, source: Source, requests: Sequence[str] = NAME_REQUESTS
) -> DataFrame:
    """Return the taxa matching each request, labelled with ``request_no``."""
    taxa = open_tables(spark, source)["taxa"]
    results = {
        number: select_rows(taxa, request)
        for number, request in enumerate(requests, start=1)
    }
    return union_with_label(results, "request_no")


def api_paged_export(
    spark: SparkSession,
    source: Source,
    request: str = PAGED_REQUEST,
    page_rows: int = PAGE_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a sorted extract of sightings as one CSV file per page, and return each row with its offset and page.

    Row numbers are assigned once, because requesting pages individually would re-sort the extract for each page.
    """
    sightings = open_tables(spark, source)["sightings"]
    parsed_request = parse_request(request, sightings.schema)
    if parsed_request.is_paged or page_rows < 1:
        raise BadRequest(
            "a paged export takes a positive page size, and neither limit nor offset"
        )
    filtered_df = sightings.filter(parsed_request.condition)
    numbered_df, _ = number_rows(
        filtered_df, total_order(parsed_request), "row_offset", parsed_request.columns
    )
    paged_df = numbered_df.withColumn(
        "page_no", F.expr(f"row_offset div {int(page_rows)} + 1")
    )

    pages = (
        paged_df.repartition("page_no")
        .sortWithinPartitions("page_no", "row_offset")
        .drop("row_offset")
    )
    write_csv(pages, output_folder(spark, output_dir), partition_by="page_no")
    key_column, *other_columns = parsed_request.columns
    return paged_df.select(key_column, "row_offset", "page_no", *other_columns)
