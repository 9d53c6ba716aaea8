"""Observer leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.ranking import count_desc_order, top_rows


def observer_leaderboard(
    sightings: DataFrame, observers: DataFrame, limit: int, group_by: Sequence[str]
) -> DataFrame:
    """Return each group's top ``limit`` known observers by ``sightings``, with their distinct ``taxa`` count.

    Observers with the same login and name are merged into one entry. Sightings are pre-aggregated before the
    join, which limits even the most active observer to one row per group and taxon.
    """
    observer_totals = (
        sightings.groupBy(*group_by, "observer_id", "taxon_id")
        .count()
        .join(observers, "observer_id")
        .groupBy(*group_by, "login", "name")
        .agg(
            F.sum("count").alias("sightings"),
            F.count_distinct("taxon_id").alias("taxa"),
        )
    )
    ranked = top_rows(
        observer_totals, count_desc_order("sightings", "login", "name"), limit, group_by
    )
    return ranked.select(*group_by, "rank_no", "login", "name", "sightings", "taxa")
