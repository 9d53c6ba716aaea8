"""Evaluate the count-drop alert for each completed import by streaming the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.ranking import with_previous_non_null
from fieldtally.plans.monitoring import RULES, drop_percent
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable

ALERTS = StreamTable(
    "count_drop_alerts",
    "id bigint, sightings_count bigint, previous_id bigint, pct_drop double, firing boolean",
)

_RUNS_PER_BUCKET = 100_000


def detect_count_drops(runs: DataFrame, threshold: float) -> DataFrame:
    """Flag runs whose ``sightings_count`` fell by more than ``threshold`` percent from the previous run by ``id``."""
    run_struct = F.struct("id", "sightings_count")
    return (
        with_previous_non_null(
            runs, "previous", run_struct, F.col("id"), _RUNS_PER_BUCKET
        )
        .withColumn(
            "pct_drop", drop_percent("previous.sightings_count", "sightings_count")
        )
        .selectExpr("id", "sightings_count", "previous.id AS previous_id", "pct_drop")
        .withColumn("firing", F.col("pct_drop") > threshold)
    )


def stream_count_drop_alerts(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    threshold: float = RULES["count_drop"].threshold,
) -> DataFrame:
    """Maintain a table of completed runs, flagging sighting count drops of more than ``threshold`` percent.

    The table has only one row per import, so each micro-batch recomputes it in full. A late-arriving run
    therefore also corrects the result for the following run.
    """
    import_log = read_file_stream(spark, folder, "import_log", pace)
    runs = import_log.filter("status = 'completed'").select("id", "sightings_count")

    def recompute_alerts(draft: Draft, new_runs: DataFrame) -> None:
        existing_runs = ALERTS.read(draft).select(new_runs.columns)
        ALERTS.replace(
            draft, detect_count_drops(new_runs.union(existing_runs), threshold)
        )

    return ALERTS.read(
        write_stream_to_store(Store.at(spark, store_dir), runs, recompute_alerts, pace)
    )
