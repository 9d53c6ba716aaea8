"""Validation and type casting for the raw lines of a delivery.

Fields are tab-delimited and map to table columns by position. There is no quoting or trimming, and an empty
field is null. Spark's casts are too permissive: they trim spaces and accept '+1', 'NaN', 'yes' and '2024-1-5'.
Each field must therefore match the regex for its type, leaving only the range check to the cast.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# Invalid UTF-8 bytes decode to this character when a line is matched or split.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class FieldPattern(NamedTuple):
    """Field regexes: ``allowed`` is the full syntax, ``ordinary`` a fast-path subset guaranteed to be in range."""

    allowed: str
    ordinary: str


def _text_pattern(max_length: int) -> FieldPattern:
    return FieldPattern(
        rf"[^\t]{{1,{max_length}}}", rf"[^\t{_REPLACEMENT_CHAR}]{{1,{max_length}}}"
    )


# Field patterns for the delivery format, looked up by column name with a fallback to data type.
_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
_INTEGER = r"-?\d+"
_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_PLAIN_NUMBER = r"-?\d{1,4}(?:\.\d+)?"
_DAY_OF_ANY_YEAR = (
    r"(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)|(?:0[13578]|1[02])-31"
)
_BOOLEAN = "(?i:true|false|t|f)"
_ANCESTRY = r"(?![^\t]{256})\d+(?:/\d+)*"
FIELD_PATTERNS = {
    "sighting_uuid": FieldPattern(_UUID, _UUID),
    "photo_uuid": FieldPattern(_UUID, _UUID),
    "ancestry": FieldPattern(_ANCESTRY, _ANCESTRY),
    "extension": _text_pattern(5),
    "string": _text_pattern(255),
    "bigint": FieldPattern(_INTEGER, r"-?\d{1,18}"),
    "int": FieldPattern(_INTEGER, r"-?\d{1,9}"),
    "smallint": FieldPattern(_INTEGER, r"-?\d{1,4}"),
    "decimal(15,10)": FieldPattern(_NUMBER, _PLAIN_NUMBER),
    "double": FieldPattern(_NUMBER, _PLAIN_NUMBER),
    "date": FieldPattern(
        r"(?!0000)\d{4}-\d\d-\d\d", rf"[12]\d{{3}}-(?:{_DAY_OF_ANY_YEAR})"
    ),
    "boolean": FieldPattern(_BOOLEAN, _BOOLEAN),
}

SPLIT_LINE = r"split(line_text, '\t')"


def _field_pattern(column: StructField) -> FieldPattern:
    return (
        FIELD_PATTERNS.get(column.name)
        or FIELD_PATTERNS[column.dataType.simpleString()]
    )


def _cast_sql(column: StructField, raw: str) -> str:
    """Build SQL that casts a field already matching its pattern. Out-of-range values become null."""
    if column.dataType == StringType():
        return f"lower({raw})" if column.name.endswith("_uuid") else raw
    if isinstance(column.dataType, DecimalType):
        # An extreme exponent would make the exact conversion build a number with billions of digits.
        magnitude = f"abs(try_cast({raw} AS double))"
        raw = f"""CASE WHEN NOT (contains({raw}, 'e') OR contains({raw}, 'E')) THEN {raw}
                        WHEN {magnitude} < 1e-{column.dataType.scale + 1} THEN '0'
                        WHEN {magnitude} < 1e{column.dataType.precision} THEN {raw} END"""
    return f"try_cast({raw} AS {column.dataType.simpleString()})"


def _is_valid_sql(column: StructField, raw: str) -> str:
    match column.dataType:
        case StringType():
            in_range = f"is_valid_utf8(line_text) OR NOT contains({raw}, '{_REPLACEMENT_CHAR}')"
        case DoubleType():
            in_range = f"abs({_cast_sql(column, raw)}) < double('inf')"
        case _:
            in_range = f"{_cast_sql(column, raw)} IS NOT NULL"
    return (
        rf"if({raw} RLIKE r'\A{_field_pattern(column).allowed}\z', {in_range}, false)"
    )


def line_error(schema: StructType) -> Column:
    """Return a struct of ``reason`` and ``column_name`` if ``line_text`` is malformed, otherwise null.

    The reason is 'field_count', or else 'missing_key' or 'bad_value' for the first invalid field. A single
    fast-path regex accepts nearly all lines. Only the rest are split and validated field by field.
    """

    def error_sql(reason: str, column_name: str) -> str:
        return f"named_struct('reason', '{reason}', 'column_name', {column_name})"

    fast_patterns = []
    cases = [
        f"WHEN size(fields) != {len(schema)} THEN {error_sql('field_count', 'NULL')}"
    ]
    for index, column in enumerate(schema):
        raw, name = f"fields[{index}]", f"'{column.name}'"
        fast_patterns.append(
            f"(?:{_field_pattern(column).ordinary})" + ("?" if column.nullable else "")
        )
        if not column.nullable:
            cases.append(f"WHEN {raw} = '' THEN {error_sql('missing_key', name)}")
        cases.append(
            f"WHEN {raw} != '' AND NOT {_is_valid_sql(column, raw)} THEN {error_sql('bad_value', name)}"
        )
    fast_line_pattern = r"\t".join(fast_patterns)
    field_checks_sql = (
        f"transform(array({SPLIT_LINE}), fields -> CASE {' '.join(cases)} END)[0]"
    )
    return F.expr(
        rf"if(line_text RLIKE r'\A{fast_line_pattern}\z', NULL, {field_checks_sql})"
    )


def typed_values(schema: StructType) -> list[str]:
    """Build a SQL cast expression for each column of a well-formed line already split into ``fields``.

    Empty fields skip the cast, because a failing cast is many times slower than a successful one.
    """
    raw_fields = {
        f"get(fields, {index})": column for index, column in enumerate(schema)
    }
    return [
        f"if({raw} = '', NULL, {_cast_sql(column, raw)}) AS {column.name}"
        for raw, column in raw_fields.items()
    ]
