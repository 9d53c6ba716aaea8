"""Tests for field-level parsing of the delivery format. The invalid values are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fieldtally.operators.parsing import malformed_lines, parse_lines
from fieldtally.schemas import SNAPSHOT_TABLES
from tests.building import line, uuid_of

UUID = "0123abcd-0000-4000-8000-00000000cdef"

VALID_VALUES = {
    ("sightings", "sighting_uuid"): {UUID: UUID, UUID.upper(): UUID},
    ("sightings", "observer_id"): {
        "": None,
        "-0": 0,
        "0" * 30 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    },
    ("sightings", "positional_accuracy"): {"2147483647": 2**31 - 1},
    ("sightings", "latitude"): {
        "1.00000000005": Decimal("1.0000000001"),
        "-1.00000000005": Decimal("-1.0000000001"),
        "1.00000000004" + "9" * 60: Decimal(1),
        "99999.99999999994": Decimal("99999.9999999999"),
        "0" * 50 + "1.5": Decimal("1.5"),
        "1.5E+2": Decimal(150),
        "5e-11": Decimal("0.0000000001"),
        "1e-99999999999": Decimal(0),
        "0e99999999999": Decimal(0),
    },
    ("sightings", "observed_on"): {
        day: date.fromisoformat(day)
        for day in ("0001-01-01", "1582-10-10", "2000-02-29")
    },
    ("sightings", "anomaly_score"): {
        "0.1": 0.1,
        "-12345.5": -12345.5,
        "1e308": 1e308,
        "1e-999": 0.0,
    },
    ("photos", "width"): {"32767": 32767, "-32768": -32768},
    ("photos", "extension"): {"🐸" * 5: "🐸" * 5},
    ("taxa", "ancestry"): {"007/" + "9" * 251: "007/" + "9" * 251},
    ("taxa", "active"): {"T": True, "f": False, "tRUE": True, "False": False},
    ("observers", "name"): {
        text: text
        for text in [" a ", '"open', "\\N", "NULL", "a\r", "\ufffd", "é" * 255]
    },
}
INVALID_VALUES = {
    ("sightings", "sighting_uuid"): [
        UUID[1:],
        UUID.replace("-", ""),
        f"{{{UUID}}}",
        UUID + "\n",
        "g" + UUID[1:],
    ],
    ("sightings", "observer_id"): [
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-",
        "1.0",
        "1e2",
        "١",
        str(2**63),
        "NULL",
    ],
    ("sightings", "positional_accuracy"): ["2147483648"],
    ("sightings", "latitude"): [
        "100000",
        "99999.99999999995",
        "1e5",
        "1e99999999999",
        ".5",
        "5.",
        "1,5",
        "NaN",
        "1e",
    ],
    ("sightings", "observed_on"): [
        "0000-01-01",
        "1900-02-29",
        "2025-1-5",
        "2025-01-01 ",
        "2025-01-01T00",
        "12025-01-01",
    ],
    ("sightings", "anomaly_score"): [
        "NaN",
        "Infinity",
        "1e309",
        "9" * 400,
        "1d",
        "0x1p3",
    ],
    ("photos", "width"): ["32768"],
    ("photos", "extension"): ["jpeg20"],
    ("taxa", "ancestry"): ["1/", "/1", "1//2", "-1", "1" * 256, "1/" * 20_000 + "1"],
    ("taxa", "active"): ["yes", "1", "true ", "falſe"],
    ("observers", "name"): ["x" * 256],
}


def _make_lines_df(spark, table: str, column: str, raw_values):
    """Build one otherwise valid line per raw value, with that value in the given column."""
    required_columns = (
        field.name for field in SNAPSHOT_TABLES[table] if not field.nullable
    )
    keys = {
        name: uuid_of(1) if name.endswith("_uuid") else 1 for name in required_columns
    }
    lines = [(text, line(table, **keys | {column: text})) for text in raw_values]
    return spark.createDataFrame(lines, ["text", "line_text"])


@pytest.mark.parametrize(("table", "column"), VALID_VALUES)
def test_parses_valid_values_and_reports_invalid_values(spark, table, column):
    lines_df = _make_lines_df(
        spark,
        table,
        column,
        [*VALID_VALUES[table, column], *INVALID_VALUES[table, column]],
    )
    assert (
        dict(parse_lines(lines_df, table, "text").select("text", column).collect())
        == VALID_VALUES[table, column]
    )
    rejects = (
        malformed_lines(lines_df, table)
        .select("text", "reason", "column_name")
        .collect()
    )
    assert rejects == [
        (text, "bad_value", column) for text in INVALID_VALUES[table, column]
    ]


def test_parses_only_valid_calendar_dates(spark):
    raw_dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    parsed = parse_lines(
        _make_lines_df(spark, "sightings", "observed_on", raw_dates), "sightings"
    ).collect()
    assert [row.observed_on for row in parsed] == [
        date(2023, 1, 1) + timedelta(days=days) for days in range(731)
    ]


def test_reports_field_count_error_first_then_leftmost_invalid_column(spark):
    errors = {
        "": ("field_count", None),
        "x\ty": ("field_count", None),
        "1\ta\tb\t": ("field_count", None),
        f"\t{'x' * 256}\t": ("missing_key", "observer_id"),
        f"x\t{'x' * 256}\t": ("bad_value", "observer_id"),
        f"1\t{'x' * 256}\t{'x' * 256}": ("bad_value", "login"),
    }
    rejects_df = malformed_lines(
        spark.createDataFrame([(text,) for text in errors], ["line_text"]), "observers"
    )
    assert {row.line_text: row[1:] for row in rejects_df.collect()} == errors
