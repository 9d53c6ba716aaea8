"""DuckDB SQL equivalents of the default extract requests."""


def _union_requests(columns: str, table: str, *conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {number} AS request_no, {columns} FROM {table} WHERE {condition}"
        for number, condition in enumerate(conditions, start=1)
    )


API_SIGHTING_FILTERS = _union_requests(
    "sighting_uuid, taxon_id, observed_on, latitude, longitude",
    "sightings",
    "taxon_id = 981 AND quality_grade = 'research'",
    "quality_grade != 'casual' AND positional_accuracy < 100",
    "year(observed_on) = 2025",
    "quality_grade IN ('research', 'needs_id') AND latitude > 50",
    "latitude IS NULL",
)

API_NAME_FILTERS = _union_requests(
    "taxon_id, name, rank",
    "taxa",
    "contains(name, 'morin')",
    "contains(lower(name), 'bra')",
    "name[1] = 'V' AND name[3] = 'l'",
    "ends_with(lower(name), 'idae') AND rank = 'family' AND active",
)

API_PAGED_EXPORT = """
SELECT sighting_uuid, row_number() OVER (ORDER BY observed_on DESC NULLS FIRST, sighting_uuid) - 1 AS row_offset,
       row_offset // 50000 + 1 AS page_no, observed_on, taxon_id
FROM sightings WHERE quality_grade = 'research'
"""
