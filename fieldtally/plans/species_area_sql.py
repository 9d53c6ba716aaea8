"""The species-area tables in DuckDB SQL."""

from fieldtally.plans.shared_sql import (
    AREA_SCALES,
    HERP_SIGHTINGS,
    HAS_COORDINATES,
    SCALED_NODES,
    rounded_ratio,
    grid_index,
)

GROUP_NAMES = ("amphibia", "reptilia", "anura", "caudata", "testudines", "serpentes")


def _cell_edge(centre: str, sign: str, limit: int) -> str:
    return f"radians(least(greatest({centre}::DOUBLE {sign} scale_deg::DOUBLE / 2, -{limit}), {limit}))"


def _surface_element(offset: str) -> str:
    """Return SQL for the WGS84 area element, in square kilometres per square radian, at a latitude in the cell."""
    lat = f"(({_NORTH} + {_SOUTH}) / 2 + {offset} * ({_NORTH} - {_SOUTH}) / 2)"
    return f"pow(6356.752314245179, 2) * cos({lat}) / pow(1 - 0.0066943799901413165 * pow(sin({lat}), 2), 2)"


_NORTH = _cell_edge("node_lat", "+", 90)
_SOUTH = _cell_edge("node_lat", "-", 90)
# Use three-point Gaussian quadrature to cross-check the closed-form area.
_CELL_AREA = f"""({_cell_edge("node_lon", "+", 180)} - {_cell_edge("node_lon", "-", 180)}) * ({_NORTH} - {_SOUTH})
    * (5 * {_surface_element("-sqrt(0.6)")} + 8 * {_surface_element("0")} + 5 * {_surface_element("sqrt(0.6)")}) / 18"""

_CELL_SIGHTINGS = f"""(
    SELECT *, {SCALED_NODES}, ({grid_index("latitude", 0.1)}, {grid_index("longitude", 0.1)}) AS site
    FROM (SELECT *, {AREA_SCALES} FROM {HERP_SIGHTINGS} WHERE rank = 'species' AND {HAS_COORDINATES})
)"""

SPECIES_AREA_CELLS = f"""
SELECT scale_deg, node_lat, node_lon, quality_grade, {_CELL_AREA} AS cell_area_km2,
       count(DISTINCT taxon_id) AS total_species,
       {", ".join(f"count(DISTINCT taxon_id) FILTER ({group}) AS {group}_species" for group in GROUP_NAMES)}
FROM {_CELL_SIGHTINGS} GROUP BY scale_deg, node_lat, node_lon, quality_grade
"""

SPECIES_AREA_TABLE = (
    f"SELECT * FROM ({SPECIES_AREA_CELLS}) WHERE quality_grade = 'research'"
)

SPECIES_AREA_SCALE_CHECK = f"""
WITH sites AS (
    SELECT scale_deg, node_lat, node_lon, count(*) * count(DISTINCT taxon_id) AS weight, list(taxon_id) AS ids
    FROM {_CELL_SIGHTINGS} WHERE quality_grade = 'research' GROUP BY scale_deg, node_lat, node_lon, site
), cells AS (
    SELECT scale_deg, {_CELL_AREA} AS area, len(list_distinct(flatten(list(ids)))) AS species
    FROM sites GROUP BY scale_deg, node_lat, node_lon HAVING sum(weight) >= 3
)
SELECT scale_deg, count(*) AS n_cells, min(area) AS min_area_km2, max(area) AS max_area_km2,
       {rounded_ratio("sum(species)", "count(*)", 1, 12)} AS mean_species, max(species) AS max_species
FROM cells GROUP BY scale_deg
"""
