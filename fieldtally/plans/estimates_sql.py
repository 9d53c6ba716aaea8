"""Exact equivalents of the sketch-based estimates in DuckDB SQL."""

from fieldtally.plans.shared_sql import AREA_SCALES, HAS_COORDINATES, SCALED_NODES

EXACT_ACTIVE_OBSERVERS = """
SELECT period, count(*) AS sightings, count(DISTINCT observer_id) AS active_observers
FROM (SELECT observer_id, unnest([strftime(observed_on, '%Y-%m'), strftime(observed_on, '%Y'), 'all']) AS period
      FROM sightings WHERE observed_on IS NOT NULL AND observer_id IS NOT NULL)
GROUP BY period
"""

EXACT_CELL_RICHNESS = f"""
SELECT scale_deg, {SCALED_NODES}, count(*) AS sightings, count(DISTINCT taxon_id) AS species
FROM (SELECT *, {AREA_SCALES} FROM sightings JOIN taxa USING (taxon_id)
      WHERE quality_grade = 'research' AND rank = 'species' AND {HAS_COORDINATES})
GROUP BY ALL
"""

SORTED_SCORES = """
SELECT quality_grade, list(anomaly_score ORDER BY anomaly_score) AS scores
FROM sightings WHERE isfinite(anomaly_score) GROUP BY quality_grade
"""
