"""Date bucketing and elapsed-time helpers, all independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def month_start(date_col: str | Column = "observed_on") -> Column:
    return F.trunc(date_col, "month")


def month_name(month_col: str) -> Column:
    """Convert a month number (1 to 12) to its abbreviated name ('Jan' to 'Dec')."""
    return F.expr(f"monthname(make_date(2000, {month_col}, 1))")


def year_month(date_col: str) -> Column:
    """Format a date as yyyy-mm."""
    return F.expr(f"left(string({date_col}), length(string({date_col})) - 3)")


def day_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def now() -> datetime:
    return datetime.now(timezone.utc)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime, which must be timezone-aware, to microseconds since the Unix epoch."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def micros_since(timestamp_col: str | Column, as_of: datetime | None) -> Column:
    """Return the microseconds elapsed until ``as_of``, or until query execution time if it is None."""
    return (
        epoch_micros(as_of) if as_of else F.unix_micros(F.current_timestamp())
    ) - F.unix_micros(timestamp_col)
