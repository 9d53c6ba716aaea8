"""Fuzzy search on taxon names, ignoring case, punctuation and word order."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.selections import is_research
from fieldtally.functions.trigrams import MIN_SIMILARITY, padded_words
from fieldtally.operators.joins import lookup
from fieldtally.operators.name_match import (
    best_match_first,
    match_names,
    match_one_name,
)
from fieldtally.operators.ranking import top_rows
from fieldtally.operators.taxonomy import with_clades
from fieldtally.sources.tables import Source, open_tables

DEFAULT_LIMIT = 20


def taxa_search(
    spark: SparkSession,
    source: Source,
    query: str = "velmorina tesalinda",
    limit: int = DEFAULT_LIMIT,
    threshold: Fraction = MIN_SIMILARITY,
    substring: bool = False,
) -> DataFrame:
    """Return the taxa most similar to ``query``. With ``substring``, names that contain the query also match."""
    contains_query = (
        F.contains(F.lower("name"), F.lower(F.lit(query))) if substring else None
    )
    matches = match_one_name(
        query, open_tables(spark, source)["taxa"], threshold, contains_query
    )
    top_matches = top_rows(matches, best_match_first(), limit)
    return top_matches.select(
        "rank_no", "taxon_id", "name", "rank", "rank_level", "active", "similarity"
    )


def _with_query(requests: DataFrame) -> DataFrame:
    return requests.withColumn("query", padded_words("query_text"))


def taxa_search_batch(
    spark: SparkSession, source: Source, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return the top ``lim`` matches for each row of ``name_requests``."""
    tables = open_tables(spark, source)
    requests = tables["name_requests"].fillna(DEFAULT_LIMIT, ["lim"]).filter("lim >= 1")
    columns = ["taxon_id", "name", "rank", "active"]
    matches = lookup(
        _with_query(requests),
        match_names(requests, tables["taxa"].select(columns), threshold),
        "query",
    )
    return matches.filter("rank_no <= lim").select(
        "request_id", "rank_no", *columns, "similarity"
    )


def name_to_clade_report(
    spark: SparkSession, source: Source, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return each request's best-matching taxon with its clade's research-grade sighting count and latest date."""
    tables = open_tables(spark, source)
    requests = tables["name_requests"]
    taxa = tables["taxa"]
    top_matches = match_names(
        requests.withColumn("lim", F.lit(1)), taxa.select("taxon_id", "name"), threshold
    )

    per_taxon = (
        tables["sightings"]
        .filter(is_research())
        .groupBy("taxon_id")
        .agg(
            F.count("*").alias("sightings"), F.max("observed_on").alias("last_observed")
        )
    )
    per_clade = (
        with_clades(per_taxon.join(taxa, "taxon_id"), "sightings", "last_observed")
        .groupBy(F.col("clade_id").alias("taxon_id"))
        .agg(
            F.sum("sightings").alias("sightings"),
            F.max("last_observed").alias("last_observed"),
        )
    )
    enriched_matches = lookup(top_matches, per_clade, "taxon_id", "left")
    report = lookup(_with_query(requests), enriched_matches, "query", "left").fillna(
        0, ["sightings"]
    )
    return report.select("request_id", "taxon_id", "name", "sightings", "last_observed")
