"""The taxonomy reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import CLADE_MEMBERS, PARENT_ID

TAXON_LINEAGE = f"""
WITH RECURSIVE linked AS (SELECT taxon_id, {PARENT_ID} AS parent_id FROM taxa), walk AS (
    SELECT taxon_id AS target_taxon_id, taxon_id, parent_id, [taxon_id] AS seen FROM linked
    UNION ALL
    SELECT target_taxon_id, up.taxon_id, up.parent_id, list_append(seen, up.taxon_id)
    FROM walk JOIN linked up ON up.taxon_id = walk.parent_id WHERE NOT list_contains(seen, up.taxon_id)
)
SELECT target_taxon_id, (len(seen) - 1)::INT AS depth, taxon_id, name, rank, rank_level
FROM walk JOIN taxa USING (taxon_id)
"""

TAXON_CHILDREN = f"""
SELECT parent_id, row_number() OVER (PARTITION BY parent_id ORDER BY sighting_count DESC, taxon_id)::INT AS rank_no,
       * EXCLUDE (parent_id)
FROM (SELECT {PARENT_ID} AS parent_id, taxon_id, name, rank, rank_level, count(sighting_uuid) AS sighting_count
      FROM taxa LEFT JOIN sightings USING (taxon_id) GROUP BY ALL)
WHERE parent_id IS NOT NULL QUALIFY rank_no <= 100
"""

CLADE_CLOSURE = f"SELECT clade_id, taxon_id FROM {CLADE_MEMBERS}"

CLADE_TOTALS = f"""
SELECT t.taxon_id, t.name, t.rank, count(DISTINCT m.taxon_id) AS clade_taxa, count(sighting_uuid) AS sightings,
       count(DISTINCT s.taxon_id) FILTER (m.rank = 'species') AS observed_species,
       count(DISTINCT observer_id) AS observers
FROM taxa t JOIN {CLADE_MEMBERS} m ON m.clade_id = t.taxon_id LEFT JOIN sightings s ON s.taxon_id = m.taxon_id
GROUP BY ALL
"""

RANK_ROLLUP = """
SELECT rank, name, count(*) AS obs_count
FROM (SELECT unnest(list_distinct(string_split(ancestry, '/'))) AS element FROM sightings JOIN taxa USING (taxon_id))
JOIN taxa ON taxon_id::VARCHAR = element
WHERE rank IN ('genus', 'family', 'order', 'class') GROUP BY ALL
"""

TAXON_SEASONALITY = """
SELECT taxon_id, month(observed_on)::INT AS month_no, count(*) AS sightings
FROM sightings WHERE quality_grade = 'research' AND taxon_id IS NOT NULL AND observed_on IS NOT NULL GROUP BY ALL
"""
