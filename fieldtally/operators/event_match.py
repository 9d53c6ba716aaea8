"""Match sightings to blitz events by date range and bounding box."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup

# Dates are grouped into 8-day bins, which map to slots modulo ``_SLOTS``. An event is replicated to each slot
# it overlaps, so its fan-out is capped at the slot count regardless of its duration.
_RUN_BITS = 3
_SLOTS = 256


def match_events(sightings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``event_id`` and the sighting's columns for each matching event and sighting. Supports streaming.

    The range join is rewritten as an equi-join on the slot, so a sighting is only tested against events that
    share its date slot. Bounds are inclusive; null or reversed bounds match nothing.
    """
    first_bin, last_bin = (
        f"shiftright(unix_date({column}), {_RUN_BITS})"
        for column in ("start_date", "end_date")
    )
    binned_events = (
        events.drop("title")
        .filter("start_date <= end_date AND min_lat <= max_lat AND min_lon <= max_lon")
        .withColumn(
            "run",
            F.expr(
                f"explode(sequence({first_bin}, least({last_bin}, {first_bin} + {_SLOTS - 1})))"
            ),
        )
        .withColumn("slot", F.expr(f"pmod(run, {_SLOTS})"))
    )
    binned_sightings = sightings.withColumn(
        "slot",
        F.expr(f"pmod(shiftright(unix_date(observed_on), {_RUN_BITS}), {_SLOTS})"),
    )
    return (
        lookup(binned_sightings, binned_events, "slot", growth=_SLOTS)
        .filter("observed_on BETWEEN start_date AND end_date")
        .filter(
            "latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon"
        )
        .select("event_id", *sightings.columns)
    )
