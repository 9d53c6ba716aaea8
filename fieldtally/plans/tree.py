"""Taxonomy tree traversal and hierarchical rollups of sightings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import ancestry
from fieldtally.functions.numbers import total
from fieldtally.functions.selections import is_dated, is_research
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import count_desc_order
from fieldtally.operators.taxonomy import (
    parent_chain,
    parent_chains,
    roll_up_to_ranks,
    with_clades,
)
from fieldtally.plans.shared import count_by
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary
from fieldtally.sources.tables import Source, Tables, open_tables

MAIN_RANKS = ("genus", "family", "order", "class")


def _taxa_with_counts(tables: Tables) -> DataFrame:
    """Return all taxa with their sighting counts, excluding sightings of descendants."""
    counts_df = get_summary(tables, "taxa").select("taxon_id", COUNT_COLUMN)
    return tables["taxa"].join(counts_df, "taxon_id", "left").fillna(0, [COUNT_COLUMN])


def taxon_lineage(
    spark: SparkSession, source: Source, taxon_id: int | None = None
) -> DataFrame:
    """Return the lineage of one or all taxa: the taxon at ``depth`` 0, its parent at 1, and so on to the root.

    Follows parent links only, even where they conflict with the taxon's own ancestry path.
    """
    taxa_df = open_tables(spark, source)["taxa"]
    details_df = taxa_df.select("taxon_id", "name", "rank", "rank_level")
    if taxon_id is not None:
        lineage_ids = parent_chain(taxa_df, taxon_id)
        depth = (
            F.array_position(
                F.lit(lineage_ids).cast("array<bigint>"), F.col("taxon_id")
            )
            - 1
        ).cast("int")
        target_id = F.lit(taxon_id).cast("bigint").alias("target_taxon_id")
        return details_df.filter(F.col("taxon_id").isin(lineage_ids)).select(
            target_id, depth.alias("depth"), "*"
        )
    lineage_df = parent_chains(taxa_df).selectExpr(
        "taxon_id AS target_taxon_id", "posexplode(chain) AS (depth, taxon_id)"
    )
    return lookup(lineage_df, details_df, "taxon_id").select(
        "target_taxon_id", "depth", *details_df.columns
    )


def ranked_children(tables: Tables) -> DataFrame:
    """Return each non-root taxon with its ``parent_id`` and its ``rank_no`` among siblings by sighting count."""
    rank_no = F.row_number().over(
        Window.partitionBy("parent_id").orderBy(
            count_desc_order(COUNT_COLUMN, "taxon_id")
        )
    )
    children_df = (
        _taxa_with_counts(tables)
        .withColumn("parent_id", ancestry.parent_id())
        .filter("parent_id IS NOT NULL")
    )
    return children_df.select(
        "parent_id",
        rank_no.alias("rank_no"),
        "taxon_id",
        "name",
        "rank",
        "rank_level",
        COUNT_COLUMN,
    )


def taxon_children(
    spark: SparkSession, source: Source, parent_id: int | None = None, limit: int = 100
) -> DataFrame:
    """Return the top direct children of one or all parents by sighting count, including unobserved children."""
    children_df = ranked_children(open_tables(spark, source)).filter(
        F.col("rank_no") <= limit
    )
    return (
        children_df
        if parent_id is None
        else children_df.filter(F.col("parent_id") == parent_id)
    )


def clade_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Build the closure table of known clades and their members, so other tools can filter by clade with a join."""
    taxa_df = open_tables(spark, source)["taxa"]
    return lookup(
        with_clades(taxa_df, "taxon_id"),
        taxa_df.selectExpr("taxon_id AS clade_id"),
        "clade_id",
        "left_semi",
    )


def clade_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the taxa, sightings, observed species and distinct observers in each taxon's clade.

    Distinct observer counts are not additive across the tree. Each observer's distinct taxa, bounded by the size of
    the taxonomy, are first co-located so that the exploded ancestor rows are deduplicated without another shuffle.
    """
    tables = open_tables(spark, source)
    taxa_df = tables["taxa"]
    sums_df = (
        with_clades(_taxa_with_counts(tables), "rank", COUNT_COLUMN)
        .groupBy("clade_id")
        .agg(
            F.count("*").alias("clade_taxa"),
            total(COUNT_COLUMN).alias("sightings"),
            F.expr(
                f"count_if(rank = 'species' AND {COUNT_COLUMN} > 0) AS observed_species"
            ),
        )
    )
    observer_taxa_df = (
        tables["sightings"].select("observer_id", "taxon_id").dropna().distinct()
    )
    clades_df = taxa_df.select(
        "taxon_id", ancestry.ancestor_ids(include_self=True).alias("clade_ids")
    )
    observer_clades_df = (
        lookup(observer_taxa_df, clades_df, "taxon_id", costly=True)
        .repartition("observer_id")
        .select("observer_id", F.explode("clade_ids").alias("clade_id"))
        .distinct()
    )
    totals_df = sums_df.join(
        count_by(observer_clades_df, "clade_id", name="observers"), "clade_id", "left"
    ).fillna(0, ["observers"])
    return taxa_df.select("taxon_id", "name", "rank").join(
        totals_df.withColumnRenamed("clade_id", "taxon_id"), "taxon_id"
    )


def rank_rollup(
    spark: SparkSession, source: Source, ranks: Sequence[str] = MAIN_RANKS
) -> DataFrame:
    """Roll up sighting counts to ancestors of the given ranks, grouped by name. A taxon is not its own ancestor."""
    tables = open_tables(spark, source)
    counts_df = get_summary(tables, "taxa").selectExpr(
        "taxon_id", f"{COUNT_COLUMN} AS obs_count"
    )
    return roll_up_to_ranks(counts_df, tables["taxa"], ranks)


def taxon_seasonality(
    spark: SparkSession, source: Source, taxon_id: int | None = None
) -> DataFrame:
    """Count research-grade sightings per month of the year, for one or all taxa."""
    taxon_filter = (
        F.col("taxon_id").isNotNull()
        if taxon_id is None
        else F.col("taxon_id") == taxon_id
    )
    sightings_df = open_tables(spark, source)["sightings"].filter(
        taxon_filter & is_research() & is_dated()
    )
    return count_by(sightings_df, "taxon_id", F.month("observed_on").alias("month_no"))
