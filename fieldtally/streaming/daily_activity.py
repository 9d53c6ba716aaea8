"""Streaming daily sighting and observer counts that handle arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.functions.selections import is_dated, is_research
from fieldtally.operators.stacking import union_by_name
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable

# One row per day, so the table stays small.
DAILY = StreamTable(
    "daily", "day date, sightings bigint, research_sightings bigint, observers bigint"
)
# The (day, observer) pairs already counted, used to deduplicate observers across micro-batches.
VISITS = StreamTable(
    "visits", "day date, observer_id bigint", looked_up_by=("day", "observer_id")
)


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    visits = batch.select("day", "observer_id").dropna().distinct()
    new_visits = VISITS.add(
        draft,
        visits.join(VISITS.read(draft, needed=visits), visits.columns, "left_anti"),
    )
    counts = union_by_name(
        [DAILY.read(draft), batch, new_visits.withColumn("observers", F.lit(1))]
    )
    metric_columns = ("sightings", "research_sightings", "observers")
    DAILY.replace(
        draft,
        counts.groupBy("day").agg(
            *(total(name).alias(name) for name in metric_columns)
        ),
    )


def stream_daily_activity(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of exact daily counts of sightings, research-grade sightings and distinct observers."""
    dated_sightings = read_file_stream(spark, folder, "sightings", pace).filter(
        is_dated()
    )
    increments = dated_sightings.select(
        F.col("observed_on").alias("day"),
        "observer_id",
        F.lit(1).alias("sightings"),
        is_research().cast("int").alias("research_sightings"),
    )
    return DAILY.read(
        write_stream_to_store(
            Store.at(spark, store_dir), increments, _process_batch, pace
        )
    )
