"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from fieldtally.ingest.validation_sql import valid_rows_sql
from fieldtally.plans.blitzes_sql import MATCHED_CTE

STREAM_DAILY_ACTIVITY = """
SELECT observed_on AS day, count(*) AS sightings, count(*) FILTER (quality_grade = 'research') AS research_sightings,
       count(DISTINCT observer_id) AS observers
FROM sightings WHERE observed_on IS NOT NULL GROUP BY ALL
"""

STREAM_OBSERVER_BURSTS = """
SELECT observer_id, min(observed_on) AS first_day, max(observed_on) AS last_day,
       count(*) AS sightings, count(DISTINCT taxon_id) AS taxa
FROM (SELECT *, observed_on - (dense_rank() OVER (PARTITION BY observer_id ORDER BY observed_on))::INT AS burst
      FROM sightings WHERE observer_id IS NOT NULL AND observed_on IS NOT NULL)
GROUP BY observer_id, burst
"""

STREAM_PHOTO_MATCHES = """
SELECT DISTINCT sighting_uuid, photo_id, s.observer_id, taxon_id, observed_on
FROM photos JOIN sightings s USING (sighting_uuid)
"""

STREAM_BLITZ_SPECIES = f"""{MATCHED_CTE}
SELECT event_id, taxon_id, taxon_name AS species, count(*) OVER (PARTITION BY event_id, taxon_id) AS sightings,
       observed_on AS first_day, sighting_uuid AS first_uuid, observer_id AS first_observer_id
FROM matched WHERE rank = 'species'
QUALIFY row_number() OVER (PARTITION BY event_id, taxon_id ORDER BY observed_on, sighting_uuid) = 1
"""

STREAM_DUMP_UPSERT = f"""
SELECT * EXCLUDE (dump_id, line_no), min(dump_id) OVER (PARTITION BY sighting_uuid) AS first_dump_id,
       dump_id AS last_dump_id
FROM {valid_rows_sql("sightings")}
QUALIFY row_number() OVER (PARTITION BY sighting_uuid ORDER BY dump_id DESC, line_no DESC) = 1
"""

STREAM_COUNT_DROP_ALERTS = """
SELECT id, sightings_count, previous_id,
       coalesce(if(previous > 0, 100 * (previous - sightings_count) / previous, NULL), 0) AS pct_drop,
       pct_drop > 10 AS firing
FROM (SELECT *, lag(id) OVER (ORDER BY id) AS previous_id, lag(sightings_count::DOUBLE) OVER (ORDER BY id) AS previous
      FROM import_log WHERE status = 'completed')
"""
