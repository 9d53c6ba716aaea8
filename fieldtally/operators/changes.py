"""Comparing two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the keys, the structs ``old`` and ``new`` of the other columns, and the ``action``.

    The action is 'insert', 'delete', 'update', or null if the columns of ``new`` are all unchanged. Null
    equals null and NaN equals NaN, in keys as in values. Keys must be unique on each side, so the join
    cannot be skewed.
    """

    def packed(rows: DataFrame, side: str) -> DataFrame:
        values = [name for name in rows.columns if name not in keys]
        return rows.select(
            *(F.col(key).alias(f"{side}_{key}") for key in keys),
            F.struct(*values).alias(side),
        )

    same_key = F.expr(" AND ".join(f"old_{key} <=> new_{key}" for key in keys))
    unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in new.columns if name not in keys
    )
    return (
        packed(old, "old")
        .join(packed(new, "new"), same_key, "full")
        .selectExpr(
            *(f"coalesce(new_{key}, old_{key}) AS {key}" for key in keys),
            "old",
            "new",
            f"""CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                     WHEN NOT ({unchanged}) THEN 'update' END AS action""",
        )
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The stored table after the inserts, updates and deletes that :func:`compare` found."""
    changes = changes.filter("action IS NOT NULL")
    touched = changes.select(*(F.col(key).alias(f"changed_{key}") for key in keys))
    untouched = stored.join(
        touched,
        F.expr(" AND ".join(f"{key} <=> changed_{key}" for key in keys)),
        "left_anti",
    )
    return untouched.unionByName(
        changes.filter("action != 'delete'").select(*keys, "new.*")
    )
