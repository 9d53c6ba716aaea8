"""Selecting rows with URL-style requests such as ``quality_grade=eq.research&order=observed_on.desc``.

=========================================  ==============================================================
``column=eq.V``, ``neq``, ``gt``, ``gte``  comparisons in the column's type; ``lt`` and ``lte`` likewise
``column=in.(A,B)``                        membership; put double quotes around a value with a comma
``column=like.P``, ``ilike``               whole-text patterns: ``*`` or ``%`` is any run, ``_`` one letter
``column=is.null``, ``true``, ``false``    the only tests that a null value can pass
``column=not.eq.V``                        ``not.`` negates any of the above
``select=a,b``  ``order=a.desc,b``         the columns to return, and their order: nulls count as largest
``limit=N``  ``offset=N``                  one page of the result
=========================================  ==============================================================

All conditions must hold. Percent escapes such as ``%20`` are decoded as UTF-8 after the request is split; a ``%``
that begins none stands for itself. Values become typed literals and are never spliced into SQL.
"""

import csv
import operator
import re
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fieldtally.functions.dates import day_literal, epoch_micros
from fieldtally.operators.ranking import number_rows

COMPARISONS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
TRUTH_VALUES = {"true": True, "false": False}
ORDERINGS = {
    "": F.asc_nulls_last,
    "asc": F.asc_nulls_last,
    "asc.nullsfirst": F.asc_nulls_first,
    "asc.nullslast": F.asc_nulls_last,
    "desc": F.desc_nulls_first,
    "desc.nullsfirst": F.desc_nulls_first,
    "desc.nullslast": F.desc_nulls_last,
}

# Pages that end within this many rows use a top-k query; deeper pages use parallel row numbering.
SHALLOW_PAGE_END = 200_000


class BadRequest(ValueError):
    """Raised when a request has an unknown column or operator, or a value that is invalid for its column."""


@dataclass
class Request:
    """A parsed request, with its filters and sort order as Spark column expressions."""

    columns: list[str]
    conditions: list[Column] = field(default_factory=list)
    order: list[Column] = field(default_factory=list)
    limit: int | None = None
    offset: int = 0

    @property
    def condition(self) -> Column:
        return reduce(operator.and_, self.conditions, F.lit(True))

    @property
    def is_paged(self) -> bool:
        return self.limit is not None or self.offset > 0

    @property
    def is_shallow(self) -> bool:
        return self.limit is not None and self.offset + self.limit <= SHALLOW_PAGE_END


def _parse_literal(text: str, column: StructField) -> Column:
    try:
        match column.dataType:
            case StringType():
                return F.lit(text)
            case IntegralType() if abs(int(text)) < 2**63:
                return F.lit(int(text))
            case DecimalType() as dtype if Decimal(text).is_finite():
                value = Decimal(text)
                fits_type = abs(value) < 10 ** (
                    dtype.precision - dtype.scale
                ) and value == round(value, dtype.scale)
                return F.lit(value).cast(dtype) if fits_type else F.lit(value)
            case DoubleType() | FloatType():
                return F.lit(float(text))
            case BooleanType():
                return F.lit(TRUTH_VALUES[text])
            case DateType():
                return day_literal(date.fromisoformat(text))
            case TimestampType():
                instant = datetime.fromisoformat(text)
                return F.timestamp_micros(
                    F.lit(
                        epoch_micros(
                            instant.replace(tzinfo=instant.tzinfo or timezone.utc)
                        )
                    )
                )
    except (ValueError, ArithmeticError, KeyError) as error:
        raise BadRequest(f"{text!r} does not fit column {column.name}") from error
    raise BadRequest(f"{text!r} does not fit column {column.name}")


def _build_predicate(column: StructField, filter_expr: str) -> Column:
    op, _, argument = filter_expr.partition(".")
    value = F.col(column.name)
    if op == "not":
        return ~_build_predicate(column, argument)
    if op in COMPARISONS:
        return COMPARISONS[op](value, _parse_literal(argument, column))
    if op == "in" and argument.startswith("(") and argument.endswith(")"):
        return value.isin(
            [
                _parse_literal(item, column)
                for item in next(csv.reader([argument[1:-1]]))
            ]
        )
    if op in ("like", "ilike") and column.dataType == StringType():
        # A backslash escapes a following %, _ or backslash; otherwise it is treated as a literal.
        pattern = re.sub(
            r"(\\[%_\\])|\\",
            lambda match: match[1] or r"\\",
            argument.replace("*", "%"),
        )
        return value.like(pattern) if op == "like" else value.ilike(pattern)
    if filter_expr == "is.null":
        return value.isNull()
    if op == "is" and argument in TRUTH_VALUES and column.dataType == BooleanType():
        return value.eqNullSafe(TRUTH_VALUES[argument])
    raise BadRequest(f"cannot apply {filter_expr!r} to column {column.name}")


def unescape(text: str) -> str:
    def decode_match(match: re.Match) -> str:
        try:
            return unquote(match[0], errors="strict")
        except UnicodeDecodeError:
            return match[0]

    return re.sub("(?:%[0-9A-Fa-f]{2})+", decode_match, text)


def parse_request(text: str, schema: StructType) -> Request:
    """Parse a request and validate it against a table's schema. Raise :class:`BadRequest` if it is invalid."""

    def check_column(name: str) -> str:
        if name not in schema.names:
            raise BadRequest(f"unknown column {name!r}")
        return name

    request = Request(list(schema.names))
    for clause in filter(None, text.split("&")):
        name, _, argument = map(unescape, clause.partition("="))
        if name == "select":
            request.columns = (
                schema.names
                if argument == "*"
                else [check_column(item) for item in argument.split(",")]
            )
        elif name == "order":
            for item in argument.split(","):
                column, _, direction = item.partition(".")
                if direction not in ORDERINGS:
                    raise BadRequest(f"unknown ordering {direction!r}")
                request.order.append(ORDERINGS[direction](check_column(column)))
        elif name in ("limit", "offset"):
            if not argument.isdecimal():
                raise BadRequest(f"{name} must be a whole number, not {argument!r}")
            setattr(request, name, int(argument))
        else:
            request.conditions.append(
                _build_predicate(schema[check_column(name)], argument)
            )
    return request


def total_order(request: Request) -> list[Column]:
    """Return the requested sort order with the selected columns as tiebreakers, so that pages never overlap."""
    return [*request.order, *map(F.asc_nulls_last, request.columns)]


def select_numbered_rows(table: DataFrame, request: Request) -> DataFrame:
    """Return the requested rows with a leading ``row_no`` column, numbered from 1 within the result."""
    df = table.filter(request.condition)
    order = total_order(request)
    if request.is_shallow:
        df = df.orderBy(order).limit(request.offset + request.limit)
    numbered, count = number_rows(df, order, "row_offset", request.columns)
    result = numbered.select(
        (F.col("row_offset") + 1 - min(request.offset, count)).alias("row_no"),
        *request.columns,
    )
    return result.filter(
        F.col("row_no").between(
            1, count if request.limit is None else min(request.limit, count)
        )
    )


def select_rows(table: DataFrame, text: str) -> DataFrame:
    """Parse a request and apply it to any table or summary."""
    request = parse_request(text, table.schema)
    df = table.filter(request.condition)
    if not request.is_paged:
        return (df.orderBy(request.order) if request.order else df).select(
            request.columns
        )
    if request.is_shallow:
        return (
            df.orderBy(total_order(request))
            .offset(request.offset)
            .limit(request.limit)
            .select(request.columns)
        )
    return (
        select_numbered_rows(table, request).orderBy("row_no").select(request.columns)
    )
