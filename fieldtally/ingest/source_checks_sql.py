"""DuckDB SQL for the import skip decision."""

IMPORT_SKIP_DECISION = """
WITH checks AS (
    SELECT now.checked_at, now.file_name, earlier.etag AS cached_etag,
           coalesce(now.etag, '') = '' OR earlier.etag IS NULL OR now.etag != earlier.etag AS changed
    FROM dump_listings now
    ASOF LEFT JOIN (SELECT * FROM dump_listings WHERE etag != '') earlier
        ON earlier.file_name = now.file_name AND now.checked_at > earlier.checked_at
), newest AS (
    SELECT checked_at, bool_or(changed) AS any_changed FROM checks GROUP BY checked_at ORDER BY checked_at DESC LIMIT 1
), last_import AS (
    SELECT status FROM import_log WHERE status IN ('completed', 'failed') ORDER BY id DESC LIMIT 1
)
SELECT checks.*,
       CASE WHEN NOT any_changed AND (SELECT status FROM last_import) = 'completed' THEN 'skip'
            WHEN any_changed IS NOT NULL THEN 'import' END AS action
FROM checks LEFT JOIN newest USING (checked_at)
"""
