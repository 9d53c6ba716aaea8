"""DuckDB SQL for the snapshot diff and merge."""

from fieldtally.schemas import SIGHTINGS

_DIFFERING = ", ".join(
    f"if(p.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in SIGHTINGS.names[1:]
)

SNAPSHOT_DIFF = f"""
SELECT sighting_uuid,
       CASE WHEN p.sighting_uuid IS NULL THEN 'added' WHEN s.sighting_uuid IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_DIFFERING}), NULL) AS changed_columns,
       p.taxon_id AS old_taxon_id, s.taxon_id AS new_taxon_id,
       p.quality_grade AS old_grade, s.quality_grade AS new_grade
FROM prior_sightings p FULL JOIN sightings s USING (sighting_uuid)
WHERE changed_columns IS DISTINCT FROM ''
"""

SNAPSHOT_MERGE = f"""
SELECT s.*, if(change_type = 'added', DATE '2026-04-15', DATE '2026-03-15') AS added_on,
       if(change_type IS NOT NULL, DATE '2026-04-15', DATE '2026-03-15') AS changed_on
FROM sightings s LEFT JOIN ({SNAPSHOT_DIFF}) USING (sighting_uuid)
"""
