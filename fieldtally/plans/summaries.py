"""The ten summary tables that dashboards read instead of the raw tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.functions.ancestry import in_clade
from fieldtally.functions.dates import month_start
from fieldtally.functions.geodesy import cell_area_km2
from fieldtally.functions.selections import Clades, is_dated, is_located, is_species
from fieldtally.operators.joins import lookup
from fieldtally.operators.taxonomy import clade_members
from fieldtally.plans.shared import count_by, sum_by, unique_photos
from fieldtally.presets import (
    AREA_SCALES,
    DENSITY_CELL_SIZE,
    HERP_CELL_SIZE,
    HERP_CLASSES,
    HERP_GROUPS,
    SITE_SIZE,
)
from fieldtally.sources.tables import Tables

COUNT_COLUMN = "sighting_count"

_NODE_COLUMNS = ("node_lat", "node_lon")


def monthly_counts(tables: Tables) -> DataFrame:
    """Count dated sightings per calendar month."""
    return count_by(
        tables["sightings"].filter(is_dated()),
        month_start().alias("month"),
        name=COUNT_COLUMN,
    )


def grade_counts(tables: Tables) -> DataFrame:
    """Count sightings per quality grade."""
    return count_by(
        tables["sightings"].filter("quality_grade IS NOT NULL"),
        "quality_grade",
        name=COUNT_COLUMN,
    )


def taxon_counts(tables: Tables) -> DataFrame:
    """Count sightings per taxon in the taxa table, excluding sightings of its descendants."""
    counts_df = count_by(tables["sightings"], "taxon_id", name=COUNT_COLUMN)
    return counts_df.join(tables["taxa"], "taxon_id").select(
        "taxon_id", "name", "rank", COUNT_COLUMN
    )


def rank_counts(tables: Tables) -> DataFrame:
    """Count sightings per taxonomic rank."""
    return sum_by(
        get_summary(tables, "taxa").filter("rank IS NOT NULL"),
        "rank",
        name=COUNT_COLUMN,
    )


def observer_counts(tables: Tables) -> DataFrame:
    """Count sightings per observer in the observers table."""
    counts_df = count_by(tables["sightings"], "observer_id", name=COUNT_COLUMN)
    return counts_df.join(tables["observers"], "observer_id").select(
        "observer_id", "login", "name", COUNT_COLUMN
    )


def license_counts(tables: Tables) -> DataFrame:
    """Count photos per license, deduplicated by photo id."""
    return count_by(
        unique_photos(tables, "license").filter("license IS NOT NULL"),
        "license",
        name="photo_count",
    )


def density_grid(tables: Tables) -> DataFrame:
    """Count georeferenced sightings per one-degree grid node."""
    counts_df = count_by(
        tables["sightings"].filter(is_located()),
        *grid.node(DENSITY_CELL_SIZE),
        name=COUNT_COLUMN,
    )
    return counts_df.select(*grid.node_degrees(DENSITY_CELL_SIZE), COUNT_COLUMN)


def clade_grid(
    tables: Tables, clades: Clades = HERP_CLASSES, size: float = HERP_CELL_SIZE
) -> DataFrame:
    """Count georeferenced sightings in the given clades, at any rank, per grid node and grade."""
    members_df = clade_members(tables["taxa"], clades).select("taxon_id")
    sightings_df = lookup(
        tables["sightings"].filter(is_located()), members_df, "taxon_id", "left_semi"
    )
    counts_df = count_by(
        sightings_df, *grid.node(size), "quality_grade", name=COUNT_COLUMN
    )
    return counts_df.select(*grid.node_degrees(size), "quality_grade", COUNT_COLUMN)


def _species(tables: Tables, clades: Clades, groups: Clades) -> DataFrame:
    """Return the id of every species in the clades, with its group membership bitmask as ``group_bits``."""
    bitmask = sum(
        in_clade(clade_id).cast("bigint") * 2**bit
        for bit, clade_id in enumerate(groups.values())
    )
    return clade_members(tables["taxa"].filter(is_species()), clades).select(
        "taxon_id", bitmask.alias("group_bits")
    )


def _site_species(tables: Tables, species_df: DataFrame) -> DataFrame:
    """Count sightings per species, site and grade."""
    sightings_df = lookup(
        tables["sightings"].filter(is_located()), species_df, "taxon_id"
    )
    return count_by(
        sightings_df,
        *grid.node(SITE_SIZE),
        "quality_grade",
        "taxon_id",
        "group_bits",
        name=COUNT_COLUMN,
    )


def species_sets(
    tables: Tables, clades: Clades = HERP_CLASSES, groups: Clades = HERP_GROUPS
) -> DataFrame:
    """Collect the species of the given clades per site and grade, overall and per group.

    Unlike distinct counts, sets can be merged into coarser cells. Sightings are first aggregated to one row per
    species, so the size of a set is bounded by the taxonomy.
    """
    sets_df = (
        _site_species(tables, _species(tables, clades, groups))
        .groupBy("row", "col", "quality_grade")
        .agg(
            F.expr("sort_array(collect_list(struct(taxon_id, group_bits))) AS species"),
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        )
    )
    all_taxon_ids = F.expr("species.taxon_id AS taxon_ids")
    group_taxon_ids = (
        F.expr(
            f"filter(species, one -> getbit(one.group_bits, {bit}) = 1).taxon_id AS {group}_taxa"
        )
        for bit, group in enumerate(groups)
    )
    return sets_df.select(
        *grid.node_degrees(SITE_SIZE),
        "quality_grade",
        all_taxon_ids,
        *group_taxon_ids,
        COUNT_COLUMN,
    )


def explode_species_sets(sets_df: DataFrame) -> DataFrame:
    """Explode each set into one row per species, adding the site's grid indices as ``row`` and ``col``."""
    return sets_df.select("*", *grid.node_indices(SITE_SIZE)).withColumn(
        "taxon_id", F.explode("taxon_ids")
    )


def species_area(
    tables: Tables, clades: Clades = HERP_CLASSES, groups: Clades = HERP_GROUPS
) -> DataFrame:
    """Compute cell areas and species counts at five scales, as input for species-area curves.

    Rolls up the species sets if they are materialized for these clades. Deduplicating each cell's species
    once avoids multiple distinct aggregations.
    """
    species_df = _species(tables, clades, groups)
    if clades == HERP_CLASSES and stored_name("species_sets") in tables.stored:
        site_species_df = lookup(
            explode_species_sets(get_summary(tables, "species_sets")),
            species_df,
            "taxon_id",
        )
    else:
        site_species_df = _site_species(tables, species_df)
    count_exprs = {"total_species": "count(*)"}
    count_exprs |= {
        f"{group}_species": f"sum(getbit(group_bits, {bit}))"
        for bit, group in enumerate(groups)
    }
    return (
        site_species_df.select(
            grid.coarser_nodes(SITE_SIZE, AREA_SCALES),
            "quality_grade",
            "taxon_id",
            "group_bits",
        )
        .distinct()
        .groupBy("scale_deg", "row", "col", "quality_grade")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .select("*", *grid.node_degrees("scale_deg"))
        .select(
            "scale_deg",
            *_NODE_COLUMNS,
            "quality_grade",
            cell_area_km2().alias("cell_area_km2"),
            *count_exprs,
        )
    )


@dataclass(frozen=True)
class SummarySpec:
    """A summary's build function, key columns, count column and optional upstream summary."""

    build: Callable[[Tables], DataFrame]
    keys: tuple[str, ...]
    count: str = COUNT_COLUMN
    built_from: str | None = None


SUMMARIES = {
    "monthly": SummarySpec(monthly_counts, ("month",)),
    "grades": SummarySpec(grade_counts, ("quality_grade",)),
    "taxa": SummarySpec(taxon_counts, ("taxon_id",)),
    "observers": SummarySpec(observer_counts, ("observer_id",)),
    "licenses": SummarySpec(license_counts, ("license",), count="photo_count"),
    "ranks": SummarySpec(rank_counts, ("rank",), built_from="taxa"),
    "grid": SummarySpec(density_grid, _NODE_COLUMNS),
    "herp_grid": SummarySpec(clade_grid, (*_NODE_COLUMNS, "quality_grade")),
    "species_sets": SummarySpec(species_sets, (*_NODE_COLUMNS, "quality_grade")),
    "species_area": SummarySpec(
        species_area,
        ("scale_deg", *_NODE_COLUMNS, "quality_grade"),
        "total_species",
        "species_sets",
    ),
}


def stored_name(name: str) -> str:
    return f"summary_{name}"


def get_summary(tables: Tables, name: str) -> DataFrame:
    """Return the materialized summary if it exists, otherwise compute it from the tables."""
    if stored_name(name) in tables.stored:
        return tables[stored_name(name)]
    return SUMMARIES[name].build(tables)
