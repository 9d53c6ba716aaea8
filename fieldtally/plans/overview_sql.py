"""DuckDB reference queries for the overview reports."""

from fieldtally.plans.shared_sql import (
    FIVE_YEARS,
    HAS_COORDINATES,
    MONTH,
    UNIQUE_PHOTOS,
    grid_node_columns,
    percent,
)

OVERVIEW_TOTALS = f"""
SELECT count(*) AS sightings,
       (SELECT count(DISTINCT photo_id) FROM photos) AS photos,
       (SELECT count(*) FROM taxa) AS taxa,
       (SELECT count(*) FROM observers) AS observers,
       {percent("count(*) FILTER (quality_grade = 'research')", "count(quality_grade)")} AS research_pct,
       {percent(f"(SELECT count(DISTINCT sighting_uuid) FROM {UNIQUE_PHOTOS})", "count(*)", digits=20)}
           AS with_photos_pct
FROM sightings
"""

OVERVIEW_LEADERS = """
SELECT 'taxa' AS list_name, row_number() OVER (ORDER BY count(*) DESC, taxon_id)::INT AS rank_no,
       taxon_id AS id, name AS label, count(*) AS sightings
FROM sightings JOIN taxa USING (taxon_id) GROUP BY taxon_id, name QUALIFY rank_no <= 20
UNION ALL
SELECT 'observers', row_number() OVER (ORDER BY count(*) DESC, observer_id)::INT AS rank_no,
       observer_id, coalesce(login, 'observer_' || observer_id), count(*)
FROM sightings JOIN observers USING (observer_id) GROUP BY observer_id, login QUALIFY rank_no <= 30
"""

OVERVIEW_MONTHLY = f"""
SELECT {MONTH} AS month, count(*) AS sightings FROM sightings WHERE {MONTH} {FIVE_YEARS} GROUP BY ALL
"""

OVERVIEW_SEASONALITY = f"""
SELECT month(observed_on)::INT AS month_no, strftime(observed_on, '%b') AS month_name, count(*) AS sightings
FROM sightings WHERE {MONTH} {FIVE_YEARS} GROUP BY ALL
"""

OVERVIEW_DENSITY_MAP = f"""
SELECT row_number() OVER (ORDER BY sightings DESC, node_lat, node_lon)::INT AS rank_no, *
FROM (SELECT {grid_node_columns(1)}, count(*) AS sightings FROM sightings WHERE {HAS_COORDINATES} GROUP BY ALL)
QUALIFY rank_no <= 5000
"""

GRADE_OPTIONS = (
    "SELECT DISTINCT quality_grade FROM sightings WHERE quality_grade IS NOT NULL"
)

TAXON_DISCOVERY = f"""
SELECT month, count(*) AS new_taxa, sum(count(*)) OVER (ORDER BY month)::BIGINT AS cumulative_taxa
FROM (SELECT min({MONTH}) AS month FROM sightings WHERE taxon_id IS NOT NULL GROUP BY taxon_id)
WHERE month {FIVE_YEARS} GROUP BY month
"""
