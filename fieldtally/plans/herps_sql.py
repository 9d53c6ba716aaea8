"""The amphibian and reptile reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import (
    HERP_SIGHTINGS,
    HAS_COORDINATES,
    MONTH,
    TEN_YEARS,
    grid_node_columns,
)

_HERPS = (
    f"WITH herps AS (SELECT * FROM {HERP_SIGHTINGS} WHERE quality_grade = 'research')"
)
_PER_CLASS = (
    "count(*) FILTER (amphibia) AS amphibia, count(*) FILTER (reptilia) AS reptilia"
)

HERP_TOTALS = f"""{_HERPS}
SELECT count(*) AS total, {_PER_CLASS}, count(DISTINCT taxon_id) FILTER (rank = 'species') AS species FROM herps
"""

HERP_MONTHLY = f"""{_HERPS}, dated AS (SELECT *, {MONTH} AS month FROM herps WHERE observed_on {TEN_YEARS})
SELECT *,
       (SELECT count(DISTINCT taxon_id) FROM dated d
        WHERE d.month <= m.month AND rank = 'species' AND d.amphibia) AS amphibia_species,
       (SELECT count(DISTINCT taxon_id) FROM dated d
        WHERE d.month <= m.month AND rank = 'species' AND NOT d.amphibia) AS reptilia_species
FROM (SELECT month, {_PER_CLASS} FROM dated GROUP BY month) m
"""

HERP_SEASONALITY = f"""{_HERPS}
SELECT strftime(observed_on, '%m %b') AS month, {_PER_CLASS} FROM herps WHERE observed_on IS NOT NULL GROUP BY 1
"""

HERP_TOP_FAMILIES = f"""{_HERPS}
SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank_no, name AS family, count(*) AS obs_count
FROM (SELECT unnest(list_distinct(string_split(ancestry, '/'))) AS element FROM herps)
JOIN taxa ON taxon_id::VARCHAR = element
WHERE rank = 'family' GROUP BY name QUALIFY rank_no <= 15
"""

HERP_SPECIES_RICHNESS = f"""{_HERPS}
SELECT name AS species, CASE WHEN amphibia THEN 'Amphibia' ELSE 'Reptilia' END AS class_name,
       count(*) AS obs_count, min(observed_on) AS first_observed, max(observed_on) AS last_observed,
       count(DISTINCT concat(round(latitude, 1), ',', round(longitude, 1))) AS approx_sites
FROM herps WHERE rank = 'species' AND observed_on {TEN_YEARS} GROUP BY ALL
"""

HERP_DENSITY_MAP = f"""{_HERPS}
SELECT {grid_node_columns(0.5)}, count(*) AS sightings FROM herps WHERE {HAS_COORDINATES} GROUP BY ALL
"""
