"""Ad hoc report for a single blitz, defined by a date range and bounding box. No stored event is required."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.functions.numbers import percent, total
from fieldtally.functions.selections import Box, DateRange, is_research, is_species
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import count_desc_order, running_total, top_rows
from fieldtally.operators.stacking import union_by_name, union_with_label
from fieldtally.plans.shared import count_by, sightings_in, with_login, with_taxon_name
from fieldtally.presets import BLITZ_WEEK, WORLD
from fieldtally.session import empty_table
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, open_tables

_REPORT_SCHEMA = (
    "section string, rank_no int, label string, observer_name string, sightings bigint, participants bigint, "
    "research_pct decimal(5,1), species bigint"
)


def _aggregate_metrics(
    tallies: DataFrame, keys: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    return tallies.groupBy(keys).agg(
        total("sightings").alias("sightings"),
        F.count_distinct("observer_id").alias("participants"),
        percent(F.sum("research"), F.sum("sightings")).alias("research_pct"),
        *extra_aggs,
    )


def _build_total_section(tallies: DataFrame) -> DataFrame:
    species_count = F.count_distinct(F.when(is_species(), F.col("taxon_id"))).alias(
        "species"
    )
    return _aggregate_metrics(tallies, [], species_count).withColumn(
        "rank_no", F.lit(1)
    )


def _build_daily_section(tallies: DataFrame) -> DataFrame:
    first_seen = (
        tallies.filter(is_species())
        .groupBy("taxon_id")
        .agg(F.min("observed_on").alias("observed_on"))
    )
    new_species_counts = count_by(first_seen, "observed_on", name="new")
    metrics = _aggregate_metrics(tallies, ["observed_on"]).join(
        new_species_counts, "observed_on", "left"
    )
    return metrics.fillna(0, ["new"]).withColumns(
        {
            "rank_no": F.row_number().over(Window.orderBy("observed_on")),
            "label": F.col("observed_on").cast("string"),
            "species": running_total("new", "observed_on"),
        }
    )


def _build_rank_section(tallies: DataFrame) -> DataFrame:
    metrics = _aggregate_metrics(
        tallies.dropna(subset="rank"), [F.col("rank").alias("label")]
    )
    return metrics.withColumn(
        "rank_no",
        F.row_number().over(Window.orderBy(count_desc_order("sightings", "label"))),
    )


def _species(tallies: DataFrame, limit: int) -> DataFrame:
    metrics = _aggregate_metrics(
        tallies.filter(is_species()), [F.col("name").alias("label")]
    )
    return top_rows(metrics, count_desc_order("sightings", "label"), limit)


def _build_observer_section(
    tallies: DataFrame, observers: DataFrame, limit: int
) -> DataFrame:
    per_taxon = tallies.groupBy("observer_id", "taxon_id").agg(
        *(F.sum(c).alias(c) for c in ("sightings", "research"))
    )
    enriched = per_taxon.join(
        observers.withColumnsRenamed({"login": "label", "name": "observer_name"}),
        "observer_id",
    )
    metrics = _aggregate_metrics(
        enriched,
        ["label", "observer_name"],
        F.count_distinct("taxon_id").alias("species"),
    )
    return top_rows(
        metrics, count_desc_order("sightings", "label", "observer_name"), limit
    )


def blitz_report(
    spark: SparkSession,
    source: Source,
    period: DateRange = BLITZ_WEEK,
    box: Box = WORLD,
    sections: Sequence[str] = ("total", "day", "rank", "species", "observer"),
    limit: int = 30,
) -> DataFrame:
    """Return sighting counts, participant counts and the research-grade percentage for each report section.

    Sections cover the overall total, each day, each taxonomic rank, and the top species and observers.
    ``species`` is the distinct species count for 'total', the cumulative species count for 'day', and the
    distinct count of taxa of any rank for 'observer'. Sightings are scanned and aggregated once, and all
    ``sections`` are derived from the materialized counts.
    """
    tables = open_tables(spark, source)
    builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "total": _build_total_section,
        "day": _build_daily_section,
        "rank": _build_rank_section,
        "species": lambda tallies: _species(tallies, limit),
        "observer": lambda tallies: _build_observer_section(
            tallies, tables["observers"], limit
        ),
    }
    if not sections or set(sections) - set(builders):
        raise ValueError(f"choose sections from {list(builders)}, not {list(sections)}")
    counts = (
        sightings_in(tables, box)
        .filter(period.contains())
        .groupBy("observed_on", "observer_id", "taxon_id")
        .agg(
            F.count("*").alias("sightings"), F.count_if(is_research()).alias("research")
        )
    )
    enriched = lookup(
        counts,
        tables["taxa"].select("taxon_id", "rank", "name"),
        "taxon_id",
        "left",
        costly=True,
    )
    tallies = materialize(enriched, "blitz-tallies")
    template = empty_table(spark, StructType.fromDDL(_REPORT_SCHEMA))
    report = union_with_label(
        {name: builders[name](tallies) for name in sections}, "section"
    )
    return union_by_name([template, report]).select(template.columns)


def blitz_report_points(
    spark: SparkSession,
    source: Source,
    period: DateRange = BLITZ_WEEK,
    box: Box = WORLD,
) -> DataFrame:
    """Return every sighting in the blitz as a map point with its taxon name and observer login."""
    tables = open_tables(spark, source)
    sightings = sightings_in(tables, box).filter(period.contains())
    enriched = with_taxon_name(
        with_login(sightings, tables), tables, skewed_like=sightings
    )
    return enriched.selectExpr(
        "sighting_uuid", "latitude", "longitude", "species", "login AS observer"
    )
