"""DuckDB SQL implementation of the key audit."""

from fieldtally.plans.shared_sql import PARENT_ID


def _check_sql(
    check_type: str,
    table: str,
    column: str,
    is_violation: str,
    value_sql: str | None = None,
) -> str:
    return f"""
    SELECT '{check_type}' AS check_type, '{table}.{column}' AS column_name, count(*) AS checked_rows,
           count(*) - count(v) AS null_rows, count(v) FILTER (bad) AS bad_rows,
           count(DISTINCT v) FILTER (bad) AS bad_values
    FROM (SELECT v, {is_violation} AS bad FROM (SELECT {value_sql or column} AS v FROM {table}))"""


def _primary_key_check(table: str, column: str) -> str:
    return _check_sql("key", table, column, "count(*) OVER (PARTITION BY v) > 1")


def _foreign_key_check(
    table: str, column: str, keys: str, value_sql: str | None = None
) -> str:
    return _check_sql(
        "reference", table, column, f"v NOT IN (SELECT {keys})", value_sql
    )


KEY_AUDIT = " UNION ALL ".join(
    [
        _primary_key_check("sightings", "sighting_uuid"),
        _primary_key_check("photos", "photo_id"),
        _primary_key_check("taxa", "taxon_id"),
        _primary_key_check("observers", "observer_id"),
        _foreign_key_check("sightings", "observer_id", "observer_id FROM observers"),
        _foreign_key_check("sightings", "taxon_id", "taxon_id FROM taxa"),
        _foreign_key_check("photos", "sighting_uuid", "sighting_uuid FROM sightings"),
        _foreign_key_check("photos", "observer_id", "observer_id FROM observers"),
        _foreign_key_check("taxa", "parent_id", "taxon_id FROM taxa", PARENT_ID),
    ]
)
