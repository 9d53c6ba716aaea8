"""Herp community reports by site. A site is a 0.1-degree grid node with enough species-level sightings to compare."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.functions.selections import (
    Clades,
    DateRange,
    Grades,
    has_grade,
    is_located,
)
from fieldtally.operators.sizing import spread
from fieldtally.plans.herps import herp_sightings
from fieldtally.plans.shared import count_by
from fieldtally.presets import (
    HERP_CELL_SIZE,
    HERP_CLASSES,
    LAST_TEN_YEARS,
    RESEARCH_ONLY,
    SITE_SIZE,
)
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, Tables, open_tables

MIN_SIGHTINGS = 5


def _aggregate_sites(
    tables: Tables,
    grades: Grades,
    period: DateRange,
    min_sightings: int,
    classes: Clades,
) -> DataFrame:
    """Return one row per site with its counts and a ``species`` array, whose size is bounded by the taxonomy."""
    sightings = herp_sightings(
        tables, has_grade(grades) & is_located() & period.contains(), classes
    ).filter("is_species")
    return (
        count_by(sightings, *grid.node(SITE_SIZE), "taxon_id", *classes)
        .groupBy("row", "col")
        .agg(
            F.collect_list("taxon_id").alias("species"),
            F.count("*").alias("species_richness"),
            F.sum("sightings").alias("total_sightings"),
            *(F.count_if(name).alias(f"{name}_species") for name in classes),
        )
        .filter(F.col("total_sightings") >= min_sightings)
    )


def herp_site_matrix(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    period: DateRange = LAST_TEN_YEARS,
    min_sightings: int = MIN_SIGHTINGS,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Return each site's sighting count and its overall and per-class species richness."""
    sites = _aggregate_sites(
        open_tables(spark, source), grades, period, min_sightings, classes
    )
    return sites.select(*grid.node_degrees(SITE_SIZE), "*").drop(
        "row", "col", "species"
    )


def site_beta_diversity(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    period: DateRange = LAST_TEN_YEARS,
    min_sightings: int = MIN_SIGHTINGS,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Compute the Jaccard distance between the species sets of each pair of sites in the same density-map cell.

    A cell spans 5 x 5 sites, so the self-join pairs each site with at most 24 others regardless of data volume.
    """
    sites_per_axis = round(HERP_CELL_SIZE / SITE_SIZE)
    cell_keys = [
        F.expr(f"int(rint({axis} / {sites_per_axis}))") for axis in ("row", "col")
    ]
    sites = _aggregate_sites(
        open_tables(spark, source), grades, period, min_sightings, classes
    )
    binned_sites = sites.select(*cell_keys, *grid.node_degrees(SITE_SIZE), "species")
    a, b = (
        binned_sites.toDF(
            "cell_row", "cell_col", f"lat_{side}", f"lon_{side}", f"set_{side}"
        )
        for side in "ab"
    )
    return (
        a.join(b.hint("merge"), ["cell_row", "cell_col"])
        .filter("lat_a < lat_b OR (lat_a = lat_b AND lon_a < lon_b)")
        .selectExpr(
            *("lat_a", "lon_a", "lat_b", "lon_b"),
            "bigint(size(set_a)) AS species_a",
            "bigint(size(set_b)) AS species_b",
            "bigint(size(array_intersect(set_a, set_b))) AS shared_species",
        )
        .withColumn(
            "jaccard_distance",
            F.expr("1 - shared_species / (species_a + species_b - shared_species)"),
        )
    )


def site_accumulation_curve(
    spark: SparkSession,
    source: Source,
    grades: Grades = RESEARCH_ONLY,
    period: DateRange = LAST_TEN_YEARS,
    min_sightings: int = MIN_SIGHTINGS,
    classes: Clades = HERP_CLASSES,
) -> DataFrame:
    """Compute the exact expected species count for 1, 2, ... randomly sampled sites (sample-based rarefaction).

    The expectation is the total species count minus the sum of each species' probability of being missed.
    Species that occupy the same number of sites share that probability. It is a cumulative product over the
    draws, and the number of draws is bounded by the number of grid nodes.
    """
    tables = open_tables(spark, source)
    sites = materialize(
        _aggregate_sites(tables, grades, period, min_sightings, classes).select(
            "species"
        ),
        "sites",
    )
    site_count = sites.count()
    occupancy = count_by(
        sites.select(F.explode("species").alias("taxon_id")),
        "taxon_id",
        name="occupied",
    )
    classes = count_by(occupancy, "occupied", name="species")

    draws = spread(classes.filter(f"occupied < {site_count}"), "occupied").withColumn(
        "sites", F.expr(f"explode(sequence(1L, {site_count} - occupied))")
    )
    log_miss_prob = F.expr(f"log1p(-occupied / ({site_count} - sites + 1))")
    cumulative_miss_prob = F.exp(
        F.sum(log_miss_prob).over(Window.partitionBy("occupied").orderBy("sites"))
    )
    expected_missed = draws.select(
        "sites", (F.col("species") * cumulative_miss_prob).alias("missed")
    )
    sample_sizes = spark.range(1, site_count + 1).selectExpr(
        "id AS sites", "0D AS missed"
    )
    species_count = count_by(occupancy, name="species").scalar()
    return (
        expected_missed.union(sample_sizes)
        .groupBy("sites")
        .agg(F.sum("missed").alias("missed"))
        .select("sites", (species_count - F.col("missed")).alias("expected_species"))
    )
