"""Reports covering all blitz events: periods in which volunteers record all they can within a bounding box."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import percent, total
from fieldtally.functions.selections import is_research, is_species
from fieldtally.operators.event_match import match_events
from fieldtally.operators.leaders import observer_leaderboard
from fieldtally.operators.ranking import count_desc_order, running_total, top_rows
from fieldtally.operators.stacking import union_with_label
from fieldtally.plans.shared import (
    count_by,
    sum_by,
    with_login,
    with_species_id,
    with_taxon_name,
)
from fieldtally.sources.tables import Source, Tables, open_tables


def _event_sightings(tables: Tables) -> DataFrame:
    return match_events(tables["sightings"], tables["blitz_events"])


def blitz_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return sightings, species, participants and research-grade percentage per event, including empty events."""
    tables = open_tables(spark, source)
    metrics = (
        with_species_id(_event_sightings(tables), tables)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("species_id").alias("species"),
            F.count_distinct("observer_id").alias("participants"),
            percent(F.count_if(is_research()), F.count("*")).alias("research_pct"),
        )
    )
    events = tables["blitz_events"].select("event_id")
    return events.join(metrics, "event_id", "left").fillna(
        0, ["sightings", "species", "participants"]
    )


def blitz_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of sightings, participants, and new and cumulative species for each event.

    Grouping sets aggregate by day and observer, and by species, in a single pass. Each group is then
    assigned to the day of its earliest sighting.
    """
    tables = open_tables(spark, source)
    observer_day_keys = ["event_id", "observed_on", "observer_id"]
    species_keys = ["event_id", "species_id"]
    groups = (
        with_species_id(_event_sightings(tables), tables)
        .withColumn("day", F.col("observed_on"))
        .groupingSets(
            [observer_day_keys, species_keys], *observer_day_keys, "species_id"
        )
        .agg(F.min("day").alias("day"), F.count("*").alias("sightings"))
    )
    daily_counts = groups.groupBy("event_id", "day").agg(
        total("sightings", where="observed_on IS NOT NULL").alias("sightings"),
        F.count("observer_id").alias("participants"),
        F.count("species_id").alias("new_species"),
    )
    return daily_counts.withColumn(
        "cumulative_species", running_total("new_species", "day", ["event_id"])
    )


def blitz_taxa(spark: SparkSession, source: Source, limit: int = 30) -> DataFrame:
    """Return two rankings by sighting count for each event: the top species by name, and all taxonomic ranks."""
    tables = open_tables(spark, source)
    per_taxon = count_by(_event_sightings(tables), "event_id", "taxon_id").join(
        tables["taxa"], "taxon_id"
    )
    species = sum_by(
        per_taxon.filter(is_species()), "event_id", F.col("name").alias("label")
    )
    ranks = sum_by(
        per_taxon.filter("rank IS NOT NULL"), "event_id", F.col("rank").alias("label")
    )
    order = count_desc_order("sightings", "label")
    rankings = {
        "species": top_rows(species, order, limit, ["event_id"]),
        "rank": ranks.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy("event_id").orderBy(order)),
        ),
    }
    return union_with_label(rankings, "list_name").select(
        "event_id", "list_name", "rank_no", "label", "sightings"
    )


def blitz_leaderboard(
    spark: SparkSession, source: Source, limit: int = 30
) -> DataFrame:
    """Return each event's most active participants, with the number of taxa each recorded."""
    tables = open_tables(spark, source)
    leaderboard = observer_leaderboard(
        _event_sightings(tables), tables["observers"], limit, ["event_id"]
    )
    return leaderboard.withColumnRenamed("taxa", "species")


def blitz_map_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's sightings with taxon name and observer login, for display on a map."""
    tables = open_tables(spark, source)
    sightings = _event_sightings(tables)
    enriched = with_taxon_name(
        with_login(sightings, tables), tables, skewed_like=sightings
    )
    return enriched.selectExpr(
        "event_id",
        "sighting_uuid",
        "latitude",
        "longitude",
        "species",
        "login AS observer",
    )
