"""Report filters: quality grades, clades, bounding boxes, date ranges and regions (box, clade and grades)."""

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.functions.dates import now
from fieldtally.schemas import COORDINATE

Grades = tuple[str, ...]
# Maps each clade's report label to its taxon id.
Clades = Mapping[str, int]


def degrees(value: float) -> Column:
    """Return an exact literal of the coordinate type, so comparisons are pushed down to the Parquet scan."""
    return F.lit(Decimal(str(value))).cast(COORDINATE)


def is_located() -> Column:
    return F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")


def is_dated() -> Column:
    return F.expr("observed_on IS NOT NULL")


def is_research() -> Column:
    return F.expr("quality_grade = 'research'")


def is_species() -> Column:
    return F.expr("rank = 'species'")


def is_scored() -> Column:
    """Check that the anomaly score is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr("anomaly_score > double('-inf') AND anomaly_score < double('inf')")


def has_grade(grades: Grades) -> Column:
    return F.col("quality_grade").isin(list(grades))


@dataclass(frozen=True)
class Box:
    """A bounding box with inclusive bounds in degrees. Reversed bounds match no rows."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def contains_sighting(self) -> Column:
        in_lat_range = F.col("latitude").between(
            degrees(self.min_lat), degrees(self.max_lat)
        )
        return in_lat_range & F.col("longitude").between(
            degrees(self.min_lon), degrees(self.max_lon)
        )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def contains(self, date_col: str = "observed_on") -> Column:
        return F.expr(
            f"{date_col} BETWEEN DATE '{self.first.isoformat()}' AND DATE '{self.last.isoformat()}'"
        )


@dataclass(frozen=True)
class LastYears:
    """A lookback window of ``years`` calendar years ending on ``as_of``, by default the date it is evaluated."""

    years: int
    as_of: date | None = None

    def period(self) -> Period:
        end = self.as_of or now().date()
        start_year = end.year - self.years
        return Period(
            date(
                start_year,
                end.month,
                min(end.day, monthrange(start_year, end.month)[1]),
            ),
            end,
        )

    def contains(self, date_col: str = "observed_on") -> Column:
        return self.period().contains(date_col)


DateRange = Period | LastYears


@dataclass(frozen=True)
class Region:
    """A sightings filter on bounding box, quality grades and clade. Clade 0 matches any taxon, including null."""

    box: Box
    grades: Grades
    clade: int = 0
