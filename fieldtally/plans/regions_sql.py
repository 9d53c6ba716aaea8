"""DuckDB reference queries for the region reports."""

from fieldtally.plans.shared_sql import FIVE_YEARS, IN_STUDY_AREA, in_clade, percent

_SELECTED_CTE = f"""
WITH selected AS (
    SELECT 'world' AS selection, quality_grade IN ('research', 'needs_id', 'casual') AS graded, *
    FROM sightings LEFT JOIN taxa USING (taxon_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    UNION ALL
    SELECT 'frogs', quality_grade = 'research', *
    FROM sightings JOIN taxa USING (taxon_id) WHERE {IN_STUDY_AREA} AND {in_clade(20979)}
)"""

REGION_TOTALS = f"""{_SELECTED_CTE}
SELECT selection, count(*) FILTER (graded) AS sightings,
       count(DISTINCT taxon_id) FILTER (graded AND rank = 'species') AS species,
       count(DISTINCT observer_id) FILTER (graded) AS observers,
       {percent("count(*) FILTER (quality_grade = 'research')", "count(sighting_uuid)")} AS research_pct
FROM (VALUES ('world'), ('frogs')) wanted(selection) LEFT JOIN selected USING (selection)
GROUP BY selection
"""

REGION_BREAKDOWNS = f"""{_SELECTED_CTE}
SELECT selection, breakdown, label, count(*) AS sightings
FROM (
    SELECT selection, 'month' AS breakdown, strftime(observed_on, '%Y-%m') AS label
    FROM selected WHERE graded AND observed_on {FIVE_YEARS}
    UNION ALL SELECT selection, 'season', strftime(observed_on, '%b') FROM selected WHERE graded
    UNION ALL SELECT selection, 'rank', rank FROM selected WHERE graded
    UNION ALL SELECT selection, 'grade', quality_grade FROM selected
) WHERE label IS NOT NULL GROUP BY ALL
"""

REGION_TOP_SPECIES = f"""{_SELECTED_CTE}
SELECT selection, row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, name)::INT AS rank_no,
       name AS species, count(*) AS sightings
FROM selected WHERE graded AND rank = 'species' GROUP BY selection, name QUALIFY rank_no <= 20
"""

REGION_TOP_OBSERVERS = f"""{_SELECTED_CTE}
SELECT selection,
       row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, login, o.name)::INT AS rank_no,
       login, o.name, count(*) AS sightings, count(DISTINCT taxon_id) AS species_seen
FROM selected JOIN observers o USING (observer_id)
WHERE graded GROUP BY selection, login, o.name QUALIFY rank_no <= 20
"""

REGION_MAP_POINTS = f"""{_SELECTED_CTE}
SELECT selection, sighting_uuid, latitude, longitude, name AS species, quality_grade FROM selected WHERE graded
"""
