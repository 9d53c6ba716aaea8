"""Row-level column expressions and small numeric helpers."""
