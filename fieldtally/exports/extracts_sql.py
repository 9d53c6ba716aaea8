"""DuckDB SQL equivalents of the joined extracts and photo URLs."""

from fieldtally.plans.shared_sql import UNIQUE_PHOTOS

EXPORT_NAMED_SIGHTINGS = """
SELECT sighting_uuid, observed_on, latitude, longitude, quality_grade, name AS species_name, rank
FROM sightings JOIN taxa USING (taxon_id) WHERE quality_grade = 'research' AND rank = 'species'
"""

EXPORT_PHOTO_COUNTS = f"""
SELECT sighting_uuid, observed_on, latitude, longitude, login, count(photo_id) AS photo_count
FROM sightings JOIN observers USING (observer_id) LEFT JOIN {UNIQUE_PHOTOS} USING (sighting_uuid)
WHERE observed_on >= DATE '2025-01-01' GROUP BY ALL
"""

_URLS = ", ".join(
    f"'https://photos.example.org/photos/' || photo_id || '/{size}.' || nullif(extension, '') AS {size}_url"
    for size in ("square", "small", "medium", "large", "original")
)

PHOTO_URLS = f"SELECT photo_id, sighting_uuid, license, {_URLS} FROM {UNIQUE_PHOTOS}"
