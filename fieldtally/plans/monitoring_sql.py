"""The monitoring reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import percent, rounded_ratio

_NOW = "TIMESTAMPTZ '2026-04-15 12:00:00+00'"
_COUNT_COLUMNS = "sightings_count, photos_count, taxa_count, observers_count"
_ALERTS_TEMPLATE = """
SELECT rule_name, value::DOUBLE AS value, threshold::DOUBLE AS threshold, value > threshold AS firing, severity
FROM ({}) rules(rule_name, value, threshold, severity)
"""


def _latest(expr: str, statuses: str, offset: int = 0) -> str:
    return f"(SELECT {expr} FROM import_log WHERE status IN ({statuses}) ORDER BY id DESC LIMIT 1 OFFSET {offset})"


_LATEST_COUNT, _PREVIOUS_COUNT = (
    _latest("sightings_count::DOUBLE", "'completed'", offset) for offset in (0, 1)
)
_AGE = f"(epoch_us({_NOW}) - epoch_us(finished_at))"

IMPORT_ALERTS = _ALERTS_TEMPLATE.format(f"""
    SELECT 'import_stale', {_latest(f"{_AGE} / 3600000000", "'completed', 'skipped'")}, 36, 'warning'
    UNION ALL SELECT 'import_failed', coalesce({_latest("status", "status")} = 'failed', false)::INT, 0, 'critical'
    UNION ALL SELECT 'count_drop', coalesce(CASE WHEN {_PREVIOUS_COUNT} > 0
        THEN 100 * ({_PREVIOUS_COUNT} - {_LATEST_COUNT}) / {_PREVIOUS_COUNT} END, 0), 10, 'warning'
    UNION ALL SELECT 'import_hung', count(*), 0, 'critical'
        FROM import_log WHERE status = 'running' AND epoch_us({_NOW}) - epoch_us(started_at) > 4 * 3600000000
""")

DATA_QUALITY_ALERTS = _ALERTS_TEMPLATE.format(f"""
    SELECT 'null_taxon', {percent("count(*) FILTER (taxon_id IS NULL)", "count(*)", 2)}::DOUBLE, 15, 'warning'
        FROM sightings
    UNION ALL SELECT 'stale_sightings', DATE '2026-04-15' - max(observed_on) + 0.5, 90, 'warning' FROM sightings
    UNION ALL SELECT 'geo_collapse',
        coalesce(max(latitude) - min(latitude) < 1 AND max(longitude) - min(longitude) < 1, false)::INT, 0, 'critical'
        FROM sightings
""")

IMPORT_HEALTH = f"""
SELECT status AS last_import_status, finished_at AS last_import_at,
       (sign({_AGE}) * {rounded_ratio(f"abs({_AGE})", "3600000000", 1, 12)})::DECIMAL(12, 1) AS hours_since_import,
       duration_seconds AS last_import_duration_seconds, error_message AS last_error,
       {_latest("finished_at", "'completed'")} AS last_completed_at,
       {", ".join(f"{_latest(name, repr('completed'))} AS {name}" for name in _COUNT_COLUMNS.split(", "))},
       {_latest("status", "status")} AS current_status,
       (SELECT count(*) FROM import_log) AS total_runs,
       (SELECT count(*) FROM import_log WHERE status = 'completed') AS completed_runs,
       (SELECT count(*) FROM import_log WHERE status = 'failed') AS failed_runs
FROM {_latest("*", "'completed', 'skipped', 'failed'")}
"""

IMPORT_HISTORY = f"""
SELECT id, started_at, finished_at, status, duration_seconds || 's' AS duration, {_COUNT_COLUMNS}, error_message,
       row_number() OVER (ORDER BY id DESC) <= 20 AS recent,
       status = 'completed' AND started_at BETWEEN TIMESTAMPTZ '2026-01-15 12:00:00+00' AND {_NOW} AS in_trend
FROM import_log QUALIFY recent OR in_trend
"""
