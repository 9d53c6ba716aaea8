"""The rolling trends in DuckDB SQL."""

ROLLING_TRENDS = """
WITH days AS (SELECT unnest([DATE '2026-04-15', DATE '2024-02-29']) AS as_of),
dated AS (SELECT *, date_trunc('month', observed_on)::DATE AS month FROM sightings WHERE observed_on IS NOT NULL),
classes(series, clade) AS (VALUES ('amphibia', '20978'), ('reptilia', '26036')),
items(series, month, counted_on, years, item) AS (
    SELECT 'sightings', month, month, 5, sighting_uuid FROM dated
    UNION ALL
    SELECT 'new_taxa', min(month), min(month), 5, taxon_id::VARCHAR FROM dated GROUP BY taxon_id
    UNION ALL
    SELECT 'active_observers', month, observed_on, 5, observer_id::VARCHAR FROM dated
    UNION ALL
    SELECT 'high_anomalies', month, observed_on, 5, sighting_uuid
    FROM dated WHERE isfinite(anomaly_score) AND anomaly_score > 0.5
    UNION ALL
    SELECT series, month, observed_on, 10, sighting_uuid
    FROM dated JOIN taxa USING (taxon_id)
    JOIN classes ON taxon_id::VARCHAR = clade OR list_contains(string_split(ancestry, '/'), clade)
    WHERE quality_grade = 'research'
)
SELECT as_of, series, month, count(DISTINCT item) AS value
FROM items JOIN days ON counted_on BETWEEN as_of - to_years(years) AND as_of
WHERE item IS NOT NULL
GROUP BY ALL
"""
