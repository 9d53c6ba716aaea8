"""Reports comparing amphibians and reptiles ("herps").

To report on other clades, pass ``classes`` as a mapping of output column name to clade id.
A taxon that belongs to several classes counts toward each of them unless a report says otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.dates import month_name, month_start
from fieldtally.functions.numbers import total
from fieldtally.functions.selections import (
    Clades,
    DateRange,
    Grades,
    has_grade,
    is_dated,
    is_species,
)
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import count_desc_order, running_total, top_rows
from fieldtally.operators.taxonomy import clade_members, roll_up_to_ranks
from fieldtally.plans.shared import count_by, sum_by
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary
from fieldtally.presets import HERP_CLASSES, LAST_TEN_YEARS, RESEARCH_ONLY
from fieldtally.sources.tables import Source, Tables, open_tables


def herp_sightings(tables: Tables, condition: Column, classes: Clades) -> DataFrame:
    """Filter sightings by ``condition`` and ``classes``, adding one flag per class and an ``is_species`` flag."""
    members = clade_members(tables["taxa"], classes).select(
        "taxon_id", *classes, is_species().alias("is_species")
    )
    return lookup(tables["sightings"].filter(condition), members, "taxon_id")


def _sightings_per_class(classes: Clades) -> list[Column]:
    return [total("sightings", where=name).alias(name) for name in classes]


def _first_class(classes: Clades) -> Column:
    """Return the capitalised name of the first class whose flag is set."""
    return F.coalesce(*(F.when(F.col(name), name.capitalize()) for name in classes))


def herp_totals(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Return a single row with total sightings, sightings per class and the distinct species count."""
    sightings = herp_sightings(open_tables(spark, source), has_grade(grades), classes)
    return count_by(sightings, "taxon_id", "is_species", *classes).agg(
        total("sightings").alias("total"),
        *_sightings_per_class(classes),
        F.count_if("is_species").alias("species"),
    )


def herp_monthly(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    period: DateRange = LAST_TEN_YEARS,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Count sightings and cumulative species since the start of the period, per month and class.

    In the cumulative counts, each species counts only toward its first matching class.
    """
    sightings = herp_sightings(
        open_tables(spark, source), has_grade(grades) & period.contains(), classes
    )
    is_new = F.col("is_species") & (
        F.col("month") == F.min("month").over(Window.partitionBy("taxon_id"))
    )
    new_species_counts = (
        F.count_if(F.col("new_in") == name.capitalize()).alias(f"new_{name}")
        for name in classes
    )
    monthly = (
        count_by(
            sightings, month_start().alias("month"), "taxon_id", "is_species", *classes
        )
        .withColumn("new_in", F.when(is_new, _first_class(classes)))
        .groupBy("month")
        .agg(*_sightings_per_class(classes), *new_species_counts)
    )
    cumulative_counts = (
        running_total(f"new_{name}", "month").alias(f"{name}_species")
        for name in classes
    )
    return monthly.select("month", *classes, *cumulative_counts)


def herp_seasonality(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Count sightings per class and calendar month, using the sortable labels '01 Jan' to '12 Dec'."""
    sightings = herp_sightings(
        open_tables(spark, source), has_grade(grades) & is_dated(), classes
    )
    monthly = sightings.groupBy(F.month("observed_on").alias("month_no")).agg(
        *(F.count_if(name).alias(name) for name in classes)
    )
    return monthly.select(
        F.format_string("%02d %s", "month_no", month_name("month_no")).alias("month"),
        *classes,
    )


def herp_top_families(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    limit: int = 15,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Return the most observed families, grouped by name. Sightings identified only to family are excluded."""
    tables = open_tables(spark, source)
    taxon_counts = count_by(
        herp_sightings(tables, has_grade(grades), classes), "taxon_id", name="obs_count"
    )
    families = roll_up_to_ranks(
        taxon_counts, tables["taxa"], ["family"]
    ).withColumnRenamed("name", "family")
    return top_rows(families, count_desc_order("obs_count", "family"), limit).select(
        "rank_no", "family", "obs_count"
    )


def herp_species_richness(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    period: DateRange = LAST_TEN_YEARS,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Return the sighting count, date range and approximate site count per species name and first matching class.

    A site is a coordinate pair rounded to one decimal place. A null coordinate counts as a distinct value.
    """
    tables = open_tables(spark, source)
    species = clade_members(tables["taxa"].filter(is_species()), classes).select(
        "taxon_id",
        F.col("name").alias("species"),
        _first_class(classes).alias("class_name"),
    )
    return (
        lookup(
            tables["sightings"].filter(has_grade(grades) & period.contains()),
            species,
            "taxon_id",
        )
        .withColumn("site", F.struct(F.round("latitude", 1), F.round("longitude", 1)))
        .groupBy("species", "class_name")
        .agg(
            F.count("*").alias("obs_count"),
            F.min("observed_on").alias("first_observed"),
            F.max("observed_on").alias("last_observed"),
            F.count_distinct("site").alias("approx_sites"),
        )
    )


def herp_density_map(
    spark: SparkSession, source: Source, grades: Grades = RESEARCH_ONLY
) -> DataFrame:
    """Sum sightings per half-degree node across the given grades, using the herp grid summary."""
    cells = get_summary(open_tables(spark, source), "herp_grid").filter(
        has_grade(grades)
    )
    nodes = cells.selectExpr("node_lat", "node_lon", f"{COUNT_COLUMN} AS sightings")
    return nodes if len(grades) == 1 else sum_by(nodes, "node_lat", "node_lon")
