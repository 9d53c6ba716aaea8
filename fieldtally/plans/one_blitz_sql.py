"""DuckDB reference query for the single-blitz report."""

BLITZ_REPORT = """
WITH taken AS (
    SELECT s.*, t.rank, t.name, o.login, o.name AS observer_name, o.observer_id IS NOT NULL AS listed
    FROM sightings s LEFT JOIN taxa t USING (taxon_id) LEFT JOIN observers o USING (observer_id)
    WHERE observed_on BETWEEN '2025-01-01' AND '2025-12-31'
      AND latitude BETWEEN 10 AND 11 AND longitude BETWEEN -84.5 AND -83.5
),
filed AS (
    SELECT 'total' AS section, NULL::VARCHAR AS label, NULL::VARCHAR AS shown_name, taken.*
    FROM (SELECT 1) LEFT JOIN taken ON true
    UNION ALL SELECT 'day', observed_on::VARCHAR, NULL, * FROM taken
    UNION ALL SELECT 'rank', rank, NULL, * FROM taken WHERE rank IS NOT NULL
    UNION ALL SELECT 'species', name, NULL, * FROM taken WHERE rank = 'species'
    UNION ALL SELECT 'observer', login, observer_name, * FROM taken WHERE listed
),
figures AS (
    SELECT section, label, shown_name, count(sighting_uuid) AS sightings, count(DISTINCT observer_id) AS participants,
           count(*) FILTER (quality_grade = 'research') AS research, count(DISTINCT taxon_id) AS taxa,
           max(observed_on) AS last_day
    FROM filed GROUP BY ALL
)
SELECT section,
       row_number() OVER (
           PARTITION BY section ORDER BY if(section = 'day', 0, -sightings), label NULLS LAST, shown_name NULLS LAST
       )::INT AS rank_no,
       label, shown_name AS observer_name, sightings, participants,
       ((2000 * research + sightings) // nullif(2 * sightings, 0) * 0.1)::DECIMAL(5, 1) AS research_pct,
       CASE WHEN section = 'observer' THEN taxa
            WHEN section IN ('total', 'day')
            THEN (SELECT count(DISTINCT taxon_id) FROM taken WHERE rank = 'species' AND observed_on <= last_day)
       END AS species
FROM figures
QUALIFY rank_no <= 30 OR section NOT IN ('species', 'observer')
"""
