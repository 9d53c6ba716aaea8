"""Default dates, periods, clades, grids and regions for jobs."""

from datetime import date, datetime, timezone

from fieldtally.functions.selections import Box, LastYears, Period, Region

PRIOR_SNAPSHOT_DAY = date(2026, 3, 15)
SNAPSHOT_DAY = date(2026, 4, 15)
AS_OF = datetime(2026, 4, 15, 12, tzinfo=timezone.utc)

LAST_FIVE_YEARS = LastYears(5)
LAST_TEN_YEARS = LastYears(10)
BLITZ_WEEK = Period(date(2025, 6, 1), date(2025, 6, 7))

ALL_GRADES = ("research", "needs_id", "casual")
RESEARCH_ONLY = ("research",)

# Taxon ids of the two "herp" classes (amphibians and reptiles), and of the groups reported within them.
HERP_CLASSES = {"amphibia": 20978, "reptilia": 26036}
HERP_GROUPS = {
    **HERP_CLASSES,
    "anura": 20979,
    "caudata": 26718,
    "testudines": 39532,
    "serpentes": 85553,
}

# Grid sizes in degrees.
SITE_SIZE = 0.1
HERP_CELL_SIZE = 0.5
DENSITY_CELL_SIZE = 1.0
AREA_SCALES = (0.1, 0.2, 0.4, 0.8, 1.6)
HOTSPOT_RESOLUTIONS = (0.1, 0.5, 1.0, 2.0, 5.0)

WORLD = Box(-90, 90, -180, 180)
STUDY_AREA = Box(10, 11, -84.5, -83.5)
REGIONS = {
    "world": Region(WORLD, ALL_GRADES),
    "frogs": Region(STUDY_AREA, RESEARCH_ONLY, clade=HERP_GROUPS["anura"]),
}
