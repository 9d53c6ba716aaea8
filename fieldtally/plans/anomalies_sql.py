"""The anomaly reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import FIVE_YEARS, HAS_COORDINATES, MONTH

_SCORED = "(SELECT * FROM sightings WHERE isfinite(anomaly_score))"


def _rounded(expr: str, scale: int) -> str:
    """Round a double via its decimal string, so that 0.00015 rounds up although its binary value is slightly lower."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


_MEAN = _rounded("avg(anomaly_score)", 4)

ANOMALY_TOTALS = f"""
SELECT threshold, (SELECT count(*) FROM {_SCORED} WHERE anomaly_score > threshold::DOUBLE) AS high_anomaly,
       (SELECT count(*) FROM {_SCORED}) AS with_scores, (SELECT {_MEAN} FROM {_SCORED}) AS mean_score
FROM (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 0.95]) AS threshold)
"""

ANOMALY_HISTOGRAM = f"""
SELECT printf('%.1f-%.1f', tenth / 10, (tenth + 1) / 10) AS score_range, count(*) AS sightings
FROM (SELECT len([step FOR step IN range(1, 10) IF step / 10 <= anomaly_score]) AS tenth FROM {_SCORED})
GROUP BY ALL
"""

ANOMALY_MONTHLY = f"""
SELECT {MONTH} AS month, {_MEAN} AS avg_score, count(*) FILTER (anomaly_score > 0.5) AS high_anomaly_count
FROM {_SCORED} WHERE observed_on {FIVE_YEARS} GROUP BY ALL
"""

ANOMALY_OUTLIERS = f"""
SELECT 'table' AS list_name, row_number() OVER (ORDER BY anomaly_score DESC, sighting_uuid)::INT AS rank_no,
       sighting_uuid, {_rounded("anomaly_score", 4)} AS score, name AS species, rank, quality_grade, observed_on,
       round(latitude, 3)::DECIMAL(16, 10) AS latitude, round(longitude, 3)::DECIMAL(16, 10) AS longitude
FROM {_SCORED} LEFT JOIN taxa USING (taxon_id) QUALIFY rank_no <= 50
UNION ALL
SELECT 'map', row_number() OVER (ORDER BY anomaly_score DESC, sighting_uuid)::INT AS rank_no,
       sighting_uuid, {_rounded("anomaly_score", 3)}, name, rank, quality_grade, observed_on, latitude, longitude
FROM {_SCORED} LEFT JOIN taxa USING (taxon_id) WHERE {HAS_COORDINATES} AND anomaly_score > 0.5 QUALIFY rank_no <= 5000
"""

ANOMALY_BY_TAXON = f"""
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY avg_score DESC, label)::INT AS rank_no,
       label, avg_score, sightings
FROM (
    SELECT 'species' AS list_name, name AS label, {_MEAN} AS avg_score, count(*) AS sightings
    FROM {_SCORED} JOIN taxa USING (taxon_id) WHERE rank = 'species' GROUP BY name HAVING count(*) >= 10
    UNION ALL
    SELECT 'rank', rank, {_MEAN}, count(*)
    FROM {_SCORED} JOIN taxa USING (taxon_id) WHERE rank IS NOT NULL GROUP BY rank
) QUALIFY list_name = 'rank' OR rank_no <= 20
"""
