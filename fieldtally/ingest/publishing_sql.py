"""DuckDB SQL for published table statistics, photo deduplication and the import profile."""

from fieldtally.plans.shared_sql import (
    HAS_COORDINATES,
    PARENT_ID,
    UNIQUE_PHOTOS,
    percent,
)
from fieldtally.schemas import SNAPSHOT_TABLES


def null_fields(table: str) -> str:
    return " + ".join(
        f"count(*) - count({name})" for name in SNAPSHOT_TABLES[table].names
    )


def _percent_where(condition: str) -> str:
    return percent(f"count(*) FILTER ({condition})", "count(*)", places=2)


SNAPSHOT_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER ({link_condition}) AS linked_count,
               {null_fields(table)} AS null_fields
        FROM {relation}"""
    for table, relation, link_condition in [
        ("sightings", "sightings", HAS_COORDINATES),
        (
            "photos",
            UNIQUE_PHOTOS,
            "sighting_uuid IN (SELECT sighting_uuid FROM sightings)",
        ),
        ("taxa", "taxa", f"{PARENT_ID} IS NOT NULL"),
        (
            "observers",
            "observers",
            "observer_id IN (SELECT observer_id FROM sightings)",
        ),
    ]
)

PHOTOS_DEDUP = f"""
SELECT kept.*, copies
FROM {UNIQUE_PHOTOS} kept JOIN (SELECT photo_id, count(*) AS copies FROM photos GROUP BY photo_id) USING (photo_id)
"""

IMPORT_PROFILE = f"""
SELECT {_percent_where("taxon_id IS NULL")} AS null_taxon_pct, {_percent_where(f"NOT ({HAS_COORDINATES})")} AS null_location_pct,
       {_percent_where("observed_on IS NULL")} AS null_observed_on_pct,
       min(observed_on) AS min_observed_on, max(observed_on) AS max_observed_on,
       count(*) FILTER (quality_grade = 'research') AS quality_research,
       count(*) FILTER (quality_grade = 'needs_id') AS quality_needs_id,
       count(*) FILTER (quality_grade = 'casual') AS quality_casual,
       min(latitude) AS bbox_min_lat, max(latitude) AS bbox_max_lat,
       min(longitude) AS bbox_min_lon, max(longitude) AS bbox_max_lon
FROM sightings
"""
