"""The hotspot reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import (
    HAS_COORDINATES,
    round_half_even,
    grid_node_columns,
)

_CELLS_CTE = f"""
WITH cells AS (
    SELECT resolution, {grid_node_columns("resolution")}, count(*) AS sightings
    FROM (SELECT *, unnest([0.1, 0.5, 1.0, 2.0, 5.0]) AS resolution FROM sightings WHERE {HAS_COORDINATES})
    GROUP BY ALL
)"""

HOTSPOT_GRID_STATS = f"""{_CELLS_CTE}
SELECT resolution, count(*) AS grid_cells, max(sightings) AS max_sightings,
       first(printf('%.2f, %.2f', node_lat::DOUBLE, node_lon::DOUBLE)
             ORDER BY sightings DESC, node_lat, node_lon) AS location,
       {round_half_even("median(sightings)")} AS median_sightings
FROM cells GROUP BY resolution
"""

HOTSPOT_RANKING = f"""{_CELLS_CTE}
SELECT resolution,
       row_number() OVER (PARTITION BY resolution ORDER BY sightings DESC, node_lat, node_lon)::INT AS rank_no,
       node_lat, node_lon, sightings
FROM cells QUALIFY rank_no <= 10000
"""

HOTSPOT_DISTRIBUTION = f"""{_CELLS_CTE}
SELECT resolution, bucket_no, ['1-9', '10-99', '100-999', '1K-9.9K', '10K-99K', '100K+'][bucket_no] AS bucket,
       count(*) AS grid_cells
FROM (SELECT resolution, least(length(sightings::VARCHAR), 6)::INT AS bucket_no FROM cells) GROUP BY ALL
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE busy AS (
    SELECT {grid_node_columns(0.1)}, count(*) AS sightings FROM sightings WHERE {HAS_COORDINATES} GROUP BY ALL HAVING count(*) >= 10
), reached AS (
    SELECT node_lat, node_lon, node_lat AS lat, node_lon AS lon, sightings AS found FROM busy
    UNION
    SELECT r.node_lat, r.node_lon, b.node_lat, b.node_lon, b.sightings
    FROM reached r JOIN busy b ON abs(b.node_lat - r.lat) <= 0.1 AND abs(b.node_lon - r.lon) % 360 IN (0, 0.1, 359.9)
)
SELECT node_lat, node_lon, sightings,
       first(lat ORDER BY lat, lon) AS cluster_lat, first(lon ORDER BY lat, lon) AS cluster_lon,
       count(*) AS cluster_nodes, sum(found)::BIGINT AS cluster_sightings
FROM busy JOIN reached USING (node_lat, node_lon) GROUP BY ALL
"""
