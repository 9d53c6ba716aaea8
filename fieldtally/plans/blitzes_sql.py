"""The blitz event reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import percent

MATCHED_CTE = """
WITH matched AS (
    SELECT event_id, s.*, t.name AS taxon_name, t.rank
    FROM blitz_events
    JOIN sightings s ON observed_on BETWEEN start_date AND end_date
        AND latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
    LEFT JOIN taxa t ON t.taxon_id = s.taxon_id
)"""

BLITZ_TOTALS = f"""{MATCHED_CTE}
SELECT event_id, count(sighting_uuid) AS sightings,
       count(DISTINCT taxon_id) FILTER (rank = 'species') AS species, count(DISTINCT observer_id) AS participants,
       {percent("count(*) FILTER (quality_grade = 'research')", "count(sighting_uuid)")} AS research_pct
FROM blitz_events LEFT JOIN matched USING (event_id) GROUP BY event_id
"""

BLITZ_DAILY = f"""{MATCHED_CTE}, firsts AS (
    SELECT event_id, min(observed_on) AS day FROM matched WHERE rank = 'species' GROUP BY event_id, taxon_id
)
SELECT *, (SELECT count(*) FROM firsts f WHERE f.event_id = d.event_id AND f.day = d.day) AS new_species,
       (SELECT count(*) FROM firsts f WHERE f.event_id = d.event_id AND f.day <= d.day) AS cumulative_species
FROM (SELECT event_id, observed_on AS day, count(*) AS sightings, count(DISTINCT observer_id) AS participants
      FROM matched GROUP BY ALL) d
"""

BLITZ_TAXA = f"""{MATCHED_CTE}
SELECT event_id, list_name,
       row_number() OVER (PARTITION BY event_id, list_name ORDER BY count(*) DESC, label)::INT AS rank_no,
       label, count(*) AS sightings
FROM (SELECT event_id, 'species' AS list_name, taxon_name AS label FROM matched WHERE rank = 'species'
      UNION ALL SELECT event_id, 'rank', rank FROM matched WHERE rank IS NOT NULL)
GROUP BY event_id, list_name, label QUALIFY list_name = 'rank' OR rank_no <= 30
"""

BLITZ_LEADERBOARD = f"""{MATCHED_CTE}
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, login, name)::INT AS rank_no,
       login, name, count(*) AS sightings, count(DISTINCT taxon_id) AS species
FROM matched JOIN observers USING (observer_id) GROUP BY event_id, login, name QUALIFY rank_no <= 30
"""

BLITZ_MAP_POINTS = f"""{MATCHED_CTE}
SELECT event_id, sighting_uuid, latitude, longitude, taxon_name AS species, login AS observer
FROM matched LEFT JOIN observers USING (observer_id)
"""
