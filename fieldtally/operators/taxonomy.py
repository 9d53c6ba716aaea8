"""Set-based operations on the taxonomy hierarchy."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.ancestry import ancestor_ids, in_clade, parent_id
from fieldtally.functions.selections import Clades
from fieldtally.operators.joins import lookup
from fieldtally.sources.scratch import materialize

_HOPS_PER_PASS = 3


def clade_members(taxa: DataFrame, clades: Clades) -> DataFrame:
    """Return the taxa in any of the clades, with a boolean column for each clade.

    Ancestry paths are checked once per taxon rather than once per sighting, which keeps clade filters cheap.
    """
    flags = {name: in_clade(clade_id) for name, clade_id in clades.items()}
    return taxa.filter(reduce(or_, flags.values())).withColumns(flags)


def with_clades(taxa: DataFrame, *columns: str) -> DataFrame:
    """Explode each taxon into one row per ``clade_id`` (itself and its ancestors), with the given columns."""
    return taxa.select(
        F.explode(ancestor_ids(include_self=True)).alias("clade_id"), *columns
    )


def roll_up_to_ranks(
    counts: DataFrame, taxa: DataFrame, ranks: Sequence[str]
) -> DataFrame:
    """Roll up each taxon's ``obs_count`` to its proper ancestors at the given ranks, grouped by rank and name."""
    per_ancestor = (
        counts.join(taxa, "taxon_id")
        .select(F.explode(ancestor_ids()).alias("taxon_id"), "obs_count")
        .groupBy("taxon_id")
        .agg(F.sum("obs_count").alias("obs_count"))
    )
    ancestors = taxa.filter(F.col("rank").isin(list(ranks)))
    return (
        per_ancestor.join(ancestors, "taxon_id")
        .groupBy("rank", "name")
        .agg(F.sum("obs_count").alias("obs_count"))
    )


def parent_chains(taxa: DataFrame) -> DataFrame:
    """Return every ``taxon_id`` with its ``chain``: itself, its parent, its grandparent, and so on.

    A chain ends at a root, before a missing parent, or before a repeated taxon (a cycle). Each pass appends
    the full chains found so far (pointer jumping), so the number of passes is logarithmic in the depth.
    """
    chains = taxa.select(
        "taxon_id", F.array("taxon_id").alias("chain"), parent_id().alias("next_id")
    )
    while True:
        next_chains = chains.selectExpr(
            "taxon_id AS next_id", "chain AS rest", "next_id AS after_rest"
        )
        for _ in range(_HOPS_PER_PASS):
            chains = lookup(chains, next_chains, "next_id", "left").selectExpr(
                "taxon_id",
                "coalesce(array_union(chain, rest), chain) AS chain",
                "if(arrays_overlap(chain, rest), NULL, after_rest) AS next_id",
            )
        chains = materialize(chains, "parent-chains")
        if chains.filter("next_id IS NOT NULL").isEmpty():
            return chains.drop("next_id")


def parent_chain(taxa: DataFrame, taxon_id: int) -> list[int]:
    """Return one taxon's chain (see :func:`parent_chains`), collecting only its members and their listed ancestors.

    Ancestry paths nearly always agree with the parent links, so two small lookups usually find the whole chain.
    """
    links = taxa.select("taxon_id", parent_id(), ancestor_ids())
    chain = []
    cache = {}
    prefetch_ids = []
    next_id = taxon_id
    while next_id is not None and next_id not in chain:
        if next_id not in cache:
            batch = links.filter(F.col("taxon_id").isin(next_id, *prefetch_ids))
            cache |= {
                node_id: (parent, path or [])
                for node_id, parent, path in batch.collect()
            }
        if next_id not in cache:
            break
        chain.append(next_id)
        next_id, prefetch_ids = cache[next_id]
    return chain
