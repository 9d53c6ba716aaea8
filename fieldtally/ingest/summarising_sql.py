"""DuckDB SQL for the stored summaries."""

from fieldtally.plans.shared_sql import (
    HERP_SIGHTINGS,
    HAS_COORDINATES,
    MONTH,
    UNIQUE_PHOTOS,
    grid_node_columns,
    grid_index,
)
from fieldtally.plans.species_area_sql import GROUP_NAMES, SPECIES_AREA_CELLS

SUMMARY_MONTHLY = f"""
SELECT {MONTH} AS month, count(*) AS sighting_count FROM sightings WHERE observed_on IS NOT NULL GROUP BY ALL
"""

SUMMARY_TAXON_COUNTS = """
SELECT taxon_id, name, rank, count(*) AS sighting_count FROM sightings JOIN taxa USING (taxon_id) GROUP BY ALL
"""

SUMMARY_OBSERVER_COUNTS = """
SELECT observer_id, login, name, count(*) AS sighting_count
FROM sightings JOIN observers USING (observer_id) GROUP BY ALL
"""

SUMMARY_CATEGORY_COUNTS = f"""
SELECT summary_name, label, count(*) AS total
FROM (SELECT 'grade' AS summary_name, quality_grade AS label FROM sightings
      UNION ALL SELECT 'rank', rank FROM sightings JOIN taxa USING (taxon_id)
      UNION ALL SELECT 'license', license FROM {UNIQUE_PHOTOS})
WHERE label IS NOT NULL GROUP BY ALL
"""

SUMMARY_DENSITY_GRID = f"SELECT {grid_node_columns(1)}, count(*) AS sighting_count FROM sightings WHERE {HAS_COORDINATES} GROUP BY ALL"

SUMMARY_HERP_GRID = f"""
SELECT {grid_node_columns(0.5)}, quality_grade, count(*) AS sighting_count FROM {HERP_SIGHTINGS} WHERE {HAS_COORDINATES} GROUP BY ALL
"""

_IDS = "coalesce(list_sort(list(DISTINCT taxon_id) FILTER ({})), [])"

SUMMARY_SPECIES_SETS = f"""
SELECT {grid_node_columns(0.1)}, quality_grade, {_IDS.format("true")} AS taxon_ids,
       {", ".join(f"{_IDS.format(group)} AS {group}_taxa" for group in GROUP_NAMES)}, count(*) AS sighting_count
FROM {HERP_SIGHTINGS} WHERE rank = 'species' AND {HAS_COORDINATES} GROUP BY ALL
"""

SUMMARY_SPECIES_AREA = SPECIES_AREA_CELLS

SUMMARY_REBUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS summary_name, count(*) AS row_count, coalesce(sum({count_column}), 0)::BIGINT AS total
        FROM ({query}) built WHERE {condition}"""
    for name, query, count_column, condition in [
        ("monthly", SUMMARY_MONTHLY, "sighting_count", "true"),
        (
            "grades",
            SUMMARY_CATEGORY_COUNTS,
            "built.total",
            "built.summary_name = 'grade'",
        ),
        (
            "ranks",
            SUMMARY_CATEGORY_COUNTS,
            "built.total",
            "built.summary_name = 'rank'",
        ),
        (
            "licenses",
            SUMMARY_CATEGORY_COUNTS,
            "built.total",
            "built.summary_name = 'license'",
        ),
        ("taxa", SUMMARY_TAXON_COUNTS, "sighting_count", "true"),
        ("observers", SUMMARY_OBSERVER_COUNTS, "sighting_count", "true"),
        ("grid", SUMMARY_DENSITY_GRID, "sighting_count", "true"),
        ("herp_grid", SUMMARY_HERP_GRID, "sighting_count", "true"),
        ("species_sets", SUMMARY_SPECIES_SETS, "sighting_count", "true"),
        ("species_area", SUMMARY_SPECIES_AREA, "total_species", "true"),
    ]
)


def _group_counts(table: str, count_alias: str) -> str:
    return f"""(
    SELECT summary_name, group_key, count(*) AS {count_alias}
    FROM (SELECT unnest(['monthly', 'grades', 'taxa', 'observers', 'ranks', 'grid']) AS summary_name,
                 unnest([strftime(observed_on, '%Y-%m'), quality_grade, t.taxon_id::VARCHAR, o.observer_id::VARCHAR,
                         rank, {grid_index("latitude", 1)} || ',' || {grid_index("longitude", 1)}]) AS group_key
          FROM {table} s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id
          LEFT JOIN observers o ON o.observer_id = s.observer_id)
    WHERE group_key IS NOT NULL GROUP BY ALL
)"""


SUMMARY_REFRESH = f"""
SELECT *, CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END AS action
FROM {_group_counts("prior_sightings", "old_count")}
FULL JOIN {_group_counts("sightings", "new_count")} USING (summary_name, group_key)
WHERE old_count IS DISTINCT FROM new_count
"""
