"""DuckDB reference queries for the bounding box reports. Radius searches are tested against brute force instead."""

from fieldtally.plans.shared_sql import IN_STUDY_AREA, UNIQUE_PHOTOS

AREA_EXTRACT = f"""
SELECT * EXCLUDE (north, east), north * north + east * east <= 0.0081 AS within_radius
FROM (SELECT *, (latitude - 10.43)::DECIMAL(19, 10) AS north, (longitude + 83.98)::DECIMAL(19, 10) AS east
      FROM sightings WHERE {IN_STUDY_AREA})
"""

AREA_CHECKLIST = f"""
SELECT name AS species, count(DISTINCT sighting_uuid) AS sightings, count(photo_id) AS photos
FROM sightings JOIN taxa USING (taxon_id) LEFT JOIN {UNIQUE_PHOTOS} USING (sighting_uuid)
WHERE quality_grade = 'research' AND rank = 'species' AND {IN_STUDY_AREA} GROUP BY name
"""
