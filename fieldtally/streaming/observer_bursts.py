"""Incrementally track *bursts*: an observer's consecutive days with a sighting. Late data can extend or merge them.

Each micro-batch recomputes only the bursts that overlap or are adjacent to its dates. Their old rows are
retracted by rows with negated counts, so both tables are append-only and are read by summing the deltas.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.functions.selections import is_dated
from fieldtally.operators.stacking import union_by_name, union_with_label
from fieldtally.plans.shared import count_by, sum_by
from fieldtally.sources.store import Draft, Store
from fieldtally.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    write_stream_to_store,
    read_file_stream,
)
from fieldtally.streaming.stream_tables import StreamTable

_SPAN = ["observer_id", "first_day", "last_day"]
_SPAN_COLUMNS = "observer_id bigint, first_day date, last_day date"


def _sum_burst_deltas(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy(_SPAN).agg(
        total("sightings").alias("sightings"), total("taxa").alias("taxa")
    )
    return totals.filter("sightings != 0")


def _sum_taxon_deltas(changes: DataFrame) -> DataFrame:
    return sum_by(changes, *_SPAN, "taxon_id").filter("sightings != 0")


BURSTS = StreamTable(
    "bursts",
    f"{_SPAN_COLUMNS}, sightings bigint, taxa bigint",
    _sum_burst_deltas,
    ["observer_id"],
)
# Sighting counts per burst and taxon, needed to count distinct taxa after bursts are merged.
BURST_TAXA = StreamTable(
    "burst_finds",
    f"{_SPAN_COLUMNS}, taxon_id bigint, sightings bigint",
    _sum_taxon_deltas,
    _SPAN,
)


def _merge_changed_spans(spans: DataFrame) -> DataFrame:
    """Merge each observer's adjacent or overlapping spans, keeping only the groups with an ``is_new`` span.

    Each span gets its group's ``start`` and ``end``. The number of calendar days bounds each window partition.
    """
    observer_window = Window.partitionBy("observer_id").orderBy(
        "first_day", "last_day", "is_new"
    )
    prev_max_day = F.max("last_day").over(
        observer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = F.when(
        prev_max_day.isNull() | (F.datediff("first_day", prev_max_day) > 1),
        F.col("first_day"),
    )
    burst_window = Window.partitionBy("observer_id", "start")
    return (
        spans.withColumn("start", burst_start)
        .withColumn("start", F.max("start").over(observer_window))
        .withColumns(
            {
                "end": F.max("last_day").over(burst_window),
                "changed": F.max("is_new").over(burst_window),
            }
        )
        .filter("changed")
        .select(*_SPAN, "start", "end")
        .distinct()
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    stored_spans = BURSTS.read(draft, needed=batch.select("observer_id")).select(_SPAN)
    span_mapping = _merge_changed_spans(
        union_with_label(
            {True: batch.select(_SPAN).distinct(), False: stored_spans}, "is_new"
        )
    )
    old_counts = BURST_TAXA.read(draft, needed=span_mapping.select(_SPAN)).join(
        span_mapping, _SPAN, "left_semi"
    )
    mapped_counts = union_by_name(
        [count_by(batch, *_SPAN, "taxon_id"), old_counts]
    ).join(span_mapping, _SPAN)
    new_counts = _sum_taxon_deltas(
        mapped_counts.withColumns(
            {"first_day": F.col("start"), "last_day": F.col("end")}
        )
    )

    changes = BURST_TAXA.add(
        draft,
        union_by_name(
            [new_counts, old_counts.withColumn("sightings", -F.col("sightings"))]
        ),
    )
    taxa_delta = F.expr("if(taxon_id IS NULL, 0, int(sign(sightings)))")
    BURSTS.add(draft, _sum_burst_deltas(changes.withColumn("taxa", taxa_delta)))


def stream_observer_bursts(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of bursts, each with its first and last day, sighting count and distinct taxon count."""
    sightings = read_file_stream(spark, folder, "sightings", pace).filter(
        is_dated() & F.col("observer_id").isNotNull()
    )
    day_spans = sightings.selectExpr(
        "observer_id", "observed_on AS first_day", "observed_on AS last_day", "taxon_id"
    )
    return BURSTS.read(
        write_stream_to_store(
            Store.at(spark, store_dir), day_spans, _process_batch, pace
        )
    )
