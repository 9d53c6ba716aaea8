"""Ratio, median and bucketing expressions that follow the reports' rounding rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(
    numerator: Column, denominator: Column, places: int, digits: int = 20
) -> Column:
    """Divide integers in decimal arithmetic, rounding half away from zero. Division by zero returns null."""
    quotient = F.try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, places).cast(f"decimal({digits},{places})")


def percent(
    numerator: Column, denominator: Column, places: int = 1, digits: int = 5
) -> Column:
    return ratio(numerator * 100, denominator, places, digits)


def median_count(count_col: str) -> Column:
    """Return the exact median of a count column, rounding half to even.

    Spark buffers one entry per distinct value, and counts summing to n have at most sqrt(2n) distinct values.
    """
    return F.rint(F.median(count_col)).cast("bigint")


def total(count_col: str, where: str = "true") -> Column:
    """Sum the counts in rows matching ``where``, returning 0 instead of null if there are none."""
    return F.expr(f"coalesce(sum(if({where}, {count_col}, NULL)), 0)")


def plain_text(value: str) -> Column:
    """Cast a column to string. Unlike a non-ANSI cast, this never formats decimals in scientific notation."""
    return F.col(f"`{value}`").try_cast("string")


def bucket_index(value: str, upper_bounds: Sequence[float]) -> Column:
    """Return the index of the first upper bound greater than the value, or ``len(upper_bounds)`` if none is."""
    cases = " ".join(
        f"WHEN {value} < {bound!r}D THEN {index}"
        for index, bound in enumerate(upper_bounds)
    )
    return F.expr(f"CASE {cases} ELSE {len(upper_bounds)} END")


def label_at(index: Column, labels: Sequence[str]) -> Column:
    return F.get(F.lit(list(labels)), index)


def number_at(index: Column, numbers: Sequence[int]) -> Column:
    """Look up a number by index. The list may be long (e.g. one per task), so the plan holds it as one literal."""
    return F.get(
        F.expr(f"CAST(split('{','.join(map(str, numbers))}', ',') AS ARRAY<BIGINT>)"),
        index,
    )
