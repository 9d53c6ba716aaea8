"""DuckDB reference queries for the site reports."""

from fieldtally.plans.shared_sql import (
    HERP_SIGHTINGS,
    HAS_COORDINATES,
    TEN_YEARS,
    grid_node_columns,
)

_SITE_SIGHTINGS_CTE = f"""
WITH at_sites AS (
    SELECT * FROM (
        SELECT {grid_node_columns(0.1)}, taxon_id, amphibia, reptilia FROM {HERP_SIGHTINGS}
        WHERE quality_grade = 'research' AND rank = 'species' AND {HAS_COORDINATES} AND observed_on {TEN_YEARS}
    ) QUALIFY count(*) OVER (PARTITION BY node_lat, node_lon) >= 5
)"""

HERP_SITE_MATRIX = f"""{_SITE_SIGHTINGS_CTE}
SELECT node_lat, node_lon, count(DISTINCT taxon_id) AS species_richness, count(*) AS total_sightings,
       count(DISTINCT taxon_id) FILTER (amphibia) AS amphibia_species,
       count(DISTINCT taxon_id) FILTER (reptilia) AS reptilia_species
FROM at_sites GROUP BY ALL
"""

SITE_BETA_DIVERSITY = f"""{_SITE_SIGHTINGS_CTE},
sites AS (SELECT node_lat AS lat, node_lon AS lon, list(DISTINCT taxon_id) AS ids FROM at_sites GROUP BY ALL)
SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
       len(a.ids) AS species_a, len(b.ids) AS species_b, len(list_intersect(a.ids, b.ids)) AS shared_species,
       1 - len(list_intersect(a.ids, b.ids)) / len(list_distinct(a.ids || b.ids)) AS jaccard_distance
FROM sites a JOIN sites b ON round(a.lat * 2) = round(b.lat * 2) AND round(a.lon * 2) = round(b.lon * 2)
WHERE (a.lat, a.lon) < (b.lat, b.lon)
"""

SITE_ACCUMULATION_CURVE = f"""{_SITE_SIGHTINGS_CTE},
occupancy AS (
    SELECT count(DISTINCT (node_lat, node_lon)) AS n,
           (SELECT count(DISTINCT (node_lat, node_lon)) FROM at_sites) AS total
    FROM at_sites GROUP BY taxon_id
)
SELECT k AS sites,
       sum(CASE WHEN k > total - n THEN 1
                ELSE 1 - exp(lgamma(total - n + 1) - lgamma(total - n - k + 1)
                             - lgamma(total + 1) + lgamma(total - k + 1)) END) AS expected_species
FROM (SELECT *, unnest(range(1, total + 1)) AS k FROM occupancy) GROUP BY k
"""
