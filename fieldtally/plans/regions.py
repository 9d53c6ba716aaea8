"""Region reports. A region is a bounding box with a quality grade filter and an optional clade filter.

Each report takes named regions and outputs the region name in the ``selection`` column. Regions are scanned
separately, so their bounding box and grade predicates are pushed down to Parquet and small regions read little data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.ancestry import in_clade
from fieldtally.functions.dates import month_start, year_month
from fieldtally.functions.numbers import percent
from fieldtally.functions.selections import (
    DateRange,
    Region,
    has_grade,
    is_research,
    is_species,
)
from fieldtally.operators.joins import lookup
from fieldtally.operators.leaders import observer_leaderboard
from fieldtally.operators.ranking import count_desc_order, top_rows
from fieldtally.operators.stacking import union_with_label
from fieldtally.plans.shared import (
    count_by,
    sightings_in,
    sum_by,
    with_species_id,
    with_taxon_name,
)
from fieldtally.presets import LAST_FIVE_YEARS, REGIONS
from fieldtally.sources.tables import Source, Tables, open_tables

Regions = Mapping[str, Region]


def _region_sightings(tables: Tables, region: Region, any_grade: bool) -> DataFrame:
    """Return a region's sightings, skipping the grade filter if ``any_grade`` is set.

    The ``graded`` column flags rows that match the region's grades.
    """
    sightings = sightings_in(tables, region.box).filter(
        has_grade(region.grades) | F.lit(any_grade)
    )
    if region.clade:
        clade_taxa = tables["taxa"].filter(in_clade(region.clade)).select("taxon_id")
        sightings = lookup(sightings, clade_taxa, "taxon_id", "left_semi")
    return sightings.withColumn("graded", has_grade(region.grades))


def _union_region_sightings(
    tables: Tables, regions: Regions, any_grade: bool = False
) -> DataFrame:
    return union_with_label(
        {name: _region_sightings(tables, regions[name], any_grade) for name in regions},
        "selection",
    )


def region_totals(
    spark: SparkSession, source: Source, regions: Regions = REGIONS
) -> DataFrame:
    """Return sighting, species and observer counts and the research-grade percentage for each region.

    The percentage ignores the region's grade filter.
    """
    tables = open_tables(spark, source)
    agg_exprs = [
        F.expr("count_if(graded) AS sightings"),
        F.expr("count(DISTINCT if(graded, species_id, NULL)) AS species"),
        F.expr("count(DISTINCT if(graded, observer_id, NULL)) AS observers"),
        percent(F.count_if(is_research()), F.count("*")).alias("research_pct"),
    ]
    totals = {
        name: with_species_id(
            _region_sightings(tables, region, any_grade=True), tables
        ).agg(*agg_exprs)
        for name, region in regions.items()
    }
    return union_with_label(totals, "selection")


def region_breakdowns(
    spark: SparkSession,
    source: Source,
    regions: Regions = REGIONS,
    period: DateRange = LAST_FIVE_YEARS,
) -> DataFrame:
    """Count each region's sightings by month, by season, by rank and by grade in a single pass.

    ``period`` applies only to the monthly breakdown. The grade breakdown ignores the region's grade filter.
    """
    tables = open_tables(spark, source)
    sightings = _union_region_sightings(tables, regions, any_grade=True)
    enriched = lookup(
        sightings, tables["taxa"].select("taxon_id", "rank"), "taxon_id", "left"
    )
    month = month_start().alias("month")
    in_period = period.contains().alias("in_period")
    counts = count_by(
        enriched, "selection", "graded", "quality_grade", "rank", month, in_period
    )
    matches_grade = F.col("graded")
    labels = {
        "month": F.when(matches_grade & F.col("in_period"), year_month("month")),
        "season": F.when(matches_grade, F.monthname("month")),
        "rank": F.when(matches_grade, F.col("rank")),
        "grade": F.col("quality_grade"),
    }
    unpivoted = counts.withColumns(labels).unpivot(
        ["selection", "sightings"], list(labels), "breakdown", "label"
    )
    return sum_by(
        unpivoted.filter("label IS NOT NULL"), "selection", "breakdown", "label"
    )


def region_top_species(
    spark: SparkSession, source: Source, regions: Regions = REGIONS, limit: int = 20
) -> DataFrame:
    """Return each region's top species by sighting count, grouped by species name."""
    tables = open_tables(spark, source)
    taxon_counts = count_by(
        _union_region_sightings(tables, regions), "selection", "taxon_id"
    )
    enriched = taxon_counts.join(tables["taxa"].filter(is_species()), "taxon_id")
    species_counts = sum_by(enriched, "selection", F.col("name").alias("species"))
    ranked = top_rows(
        species_counts, count_desc_order("sightings", "species"), limit, ["selection"]
    )
    return ranked.select("selection", "rank_no", "species", "sightings")


def region_top_observers(
    spark: SparkSession, source: Source, regions: Regions = REGIONS, limit: int = 20
) -> DataFrame:
    """Return each region's top observers by sighting count, with their distinct taxon count in that region."""
    tables = open_tables(spark, source)
    sightings = _union_region_sightings(tables, regions)
    leaderboard = observer_leaderboard(
        sightings, tables["observers"], limit, ["selection"]
    )
    return leaderboard.withColumnRenamed("taxa", "species_seen")


def region_map_points(
    spark: SparkSession, source: Source, regions: Regions = REGIONS
) -> DataFrame:
    """Return every sighting in each region as a map point with its taxon name."""
    tables = open_tables(spark, source)
    enriched = with_taxon_name(_union_region_sightings(tables, regions), tables)
    return enriched.select(
        "selection",
        "sighting_uuid",
        "latitude",
        "longitude",
        "species",
        "quality_grade",
    )
