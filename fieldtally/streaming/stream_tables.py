"""Streaming state and output tables that support appending a micro-batch without a full rewrite.

Rows may arrive decades late, so state can never be evicted by a watermark. Unbounded state is therefore
persisted as Parquet in the shared store, where it survives executor loss.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fieldtally.operators.sizing import estimated_bytes
from fieldtally.operators.stacking import union_by_name
from fieldtally.session import empty_table
from fieldtally.sources.buckets import read_bucketed, write_bucketed
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import Draft, Version

# Maximum number of keys pushed down to the Parquet scan for bucket pruning and page skipping.
MAX_PUSHED_KEYS = 1000


@dataclass(frozen=True, eq=False)
class StreamTable:
    """A table to which each micro-batch can append a part. ``columns`` is its DDL schema, key columns first.

    If later rows update earlier ones, ``combine`` merges rows from multiple parts into the current state. It
    must be associative. Tables used for key lookups by later micro-batches are bucketed by the
    ``looked_up_by`` columns.
    """

    name: str
    columns: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    looked_up_by: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, version: Version, needed: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``needed`` gives values for leading columns, prune other rows (best effort)."""
        if self.name not in version:
            return empty_table(version.store.spark, self.schema)
        df = version[self.name] if needed is None else self._rows_with(version, needed)
        return self.combine(df) if len(version.parts(self.name)) > 1 else df

    def add(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the rows as stored. The input must already be reduced as by ``combine``."""
        appended = self._write(
            draft, df.select(self.schema.names), draft.parts(self.name)
        )
        self._compact(draft)
        return appended

    def replace(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the whole table, which is simpler than appending for tables that stay small."""
        draft.write(self.name, df.select(self.schema.names))

    def _write(self, draft: Draft, df: DataFrame, keeping: Sequence[str]) -> DataFrame:
        if self.looked_up_by:
            return draft.write(
                self.name, df, keeping, partial(write_bucketed, keys=self.looked_up_by)
            )
        return draft.write(self.name, df, keeping)

    def _rows_with(self, version: Version, needed: DataFrame) -> DataFrame:
        """Semi-join each bucketed part with the ``needed`` keys. Only the keys are shuffled, never the stored rows.

        Parts no larger than the keys skip the join, since returning their extra rows is cheaper.
        """
        store = version.store
        keys = materialize(needed.distinct(), "needed-keys")
        predicate = _build_pushdown_predicate(keys)

        def read_part(part: str, size: int) -> DataFrame:
            df = read_bucketed(
                store.spark, store.part_path(part), self.schema, self.looked_up_by
            ).filter(predicate)
            return (
                df.join(keys.hint("shuffle_hash"), keys.columns, "semi")
                if size > estimated_bytes(keys)
                else df
            )

        return union_by_name(
            map(read_part, version.parts(self.name), version.part_sizes(self.name))
        )

    def _compact(self, draft: Draft) -> None:
        """When a part is no larger than all later parts combined, compact them into one part sorted by all columns.

        This keeps both the part count and the write amplification logarithmic.
        """
        parts = draft.parts(self.name)
        sizes = draft.part_sizes(self.name)
        start = next(
            (
                index
                for index in range(len(parts) - 1)
                if sizes[index] <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start is not None:
            df = self.combine(draft.read(self.name, parts[start:]))
            self._write(
                draft,
                df if self.looked_up_by else df.orderBy(df.columns),
                parts[:start],
            )


def _build_pushdown_predicate(needed: DataFrame) -> str:
    """Build an ``IN`` predicate on the first column, or ``true`` if it has too many values and ``false`` if none."""
    col_name, dtype = needed.dtypes[0]
    values = (
        needed.select(col_name)
        .dropna()
        .distinct()
        .selectExpr(f"hex(string({col_name}))")
        .take(MAX_PUSHED_KEYS + 1)
    )
    if len(values) > MAX_PUSHED_KEYS:
        return "true"
    literals = ", ".join(
        f"CAST(string(X'{hex_value}') AS {dtype})" for (hex_value,) in values
    )
    return f"{col_name} IN ({literals})" if literals else "false"
