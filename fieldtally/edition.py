"""The April 2026 edition of the date- and location-dependent reports.

Reports are relative to the current date by default. These wrappers pin the dates and locations to that snapshot so
its published figures stay reproducible. See each report's definition for details.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally import views
from fieldtally.functions.selections import Period
from fieldtally.plans import (
    anomalies,
    herps,
    monitoring,
    observers,
    one_blitz,
    overview,
    places,
    regions,
    sites,
    trends,
)
from fieldtally.presets import AS_OF, STUDY_AREA
from fieldtally.sources.tables import Source

FIVE_YEARS = Period(date(2021, 5, 1), date(2026, 5, 1))
TEN_YEARS = Period(date(2016, 5, 1), date(2026, 5, 1))
LAST_FULL_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))
COMPARISON_DAY = date(2024, 2, 29)


def anomaly_monthly(spark: SparkSession, source: Source) -> DataFrame:
    return anomalies.anomaly_monthly(spark, source, period=FIVE_YEARS)


def observer_growth(spark: SparkSession, source: Source) -> DataFrame:
    return observers.observer_growth(spark, source, period=FIVE_YEARS)


def overview_monthly(spark: SparkSession, source: Source) -> DataFrame:
    return overview.overview_monthly(spark, source, period=FIVE_YEARS)


def overview_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    return overview.overview_seasonality(spark, source, period=FIVE_YEARS)


def taxon_discovery(spark: SparkSession, source: Source) -> DataFrame:
    return overview.taxon_discovery(spark, source, period=FIVE_YEARS)


def region_breakdowns(spark: SparkSession, source: Source) -> DataFrame:
    return regions.region_breakdowns(spark, source, period=FIVE_YEARS)


def herp_monthly(spark: SparkSession, source: Source) -> DataFrame:
    return herps.herp_monthly(spark, source, period=TEN_YEARS)


def herp_species_richness(spark: SparkSession, source: Source) -> DataFrame:
    return herps.herp_species_richness(spark, source, period=TEN_YEARS)


def herp_site_matrix(spark: SparkSession, source: Source) -> DataFrame:
    return sites.herp_site_matrix(spark, source, period=TEN_YEARS)


def site_beta_diversity(spark: SparkSession, source: Source) -> DataFrame:
    return sites.site_beta_diversity(spark, source, period=TEN_YEARS)


def site_accumulation_curve(spark: SparkSession, source: Source) -> DataFrame:
    return sites.site_accumulation_curve(spark, source, period=TEN_YEARS)


def import_alerts(spark: SparkSession, source: Source) -> DataFrame:
    return monitoring.import_alerts(spark, source, AS_OF)


def data_quality_alerts(spark: SparkSession, source: Source) -> DataFrame:
    return monitoring.data_quality_alerts(spark, source, AS_OF)


def import_health(spark: SparkSession, source: Source) -> DataFrame:
    return monitoring.import_health(spark, source, AS_OF)


def import_history(spark: SparkSession, source: Source) -> DataFrame:
    return monitoring.import_history(spark, source, AS_OF)


def rolling_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling trends as of the edition date and an earlier comparison date."""
    return trends.compute_trends_as_of(spark, source, [AS_OF.date(), COMPARISON_DAY])


def blitz_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the blitz report for the study area, treating the last full year as a single event."""
    return one_blitz.blitz_report(spark, source, LAST_FULL_YEAR, STUDY_AREA)


def sightings_near(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest sightings within 50 km of the busiest site."""
    return places.sightings_near(spark, source, radius_km=50.0)


def sql_lookups(spark: SparkSession, source: Source) -> DataFrame:
    return views.sql_lookups(spark, source, AS_OF)
