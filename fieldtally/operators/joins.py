"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import number_at
from fieldtally.operators.sizing import get_broadcast_threshold, fits_broadcast
from fieldtally.session import task_count
from fieldtally.sources.scratch import materialize

# A salted join counts keys in this many hash slots per task, and splits hot slots so each task gets a few splits.
SLOTS_PER_TASK = 16
MAX_SLOTS = 2**15
SPLITS_PER_TASK = 4
# Broadcast size of one 64-bit Bloom filter word.
_FILTER_WORD_BYTES = 32
_ROW_KEY = "sighting_uuid"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    growth: float = 1,
    skewed_like: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates hot keys in ``df``.

    The lookup table is broadcast if it fits after scaling its size by ``growth``. If both sides are large, the join
    is salted, which requires counting the keys first. To avoid computing ``df`` twice, either pass a cheaper DataFrame
    with the same key distribution as ``skewed_like``, or set ``costly`` to materialize ``df`` once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, growth):
        return df.join(F.broadcast(lookup_df), keys, how)
    if growth > 1:
        # Force a sort-merge join, or Spark would underestimate the lookup table's size and broadcast it.
        lookup_df = lookup_df.hint("merge")
    if df.isStreaming:
        # A stream's keys cannot be counted up front, so treat every key as hot.
        return _salted_join(
            df, lookup_df, keys, how, F.lit(task_count(df.sparkSession))
        )
    if fits_broadcast(df, max(growth, 1)):
        return df.join(lookup_df, keys, how)
    if costly:
        df = materialize(df, "join-input")
    salt_count = _splits_per_key(df if skewed_like is None else skewed_like, keys)
    return (
        df.join(lookup_df, keys, how)
        if salt_count is None
        else _salted_join(df, lookup_df, keys, how, salt_count)
    )


def _splits_per_key(df: DataFrame, keys: list[str]) -> Column | None:
    """Return the number of salt values each key needs given its share of the rows, or None if no key is hot.

    Keys, including null, are hashed into a fixed number of slots, so only a small histogram is collected.
    """
    num_tasks = task_count(df.sparkSession)
    slot_count = min(SLOTS_PER_TASK * num_tasks, MAX_SLOTS)
    slot = F.pmod(
        F.hash(*(F.col(key).cast(df.schema[key].dataType) for key in keys)),
        F.lit(slot_count),
    )
    histogram = dict(df.groupBy(slot).count().collect())
    rows_per_split = max(
        1.0, sum(histogram.values()) / slot_count * SLOTS_PER_TASK / SPLITS_PER_TASK
    )
    salt_counts = [
        max(1, math.ceil(histogram.get(index, 0) / rows_per_split))
        for index in range(slot_count)
    ]
    return number_at(slot, salt_counts) if max(salt_counts) > 1 else None


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, salt_count: Column
) -> DataFrame:
    """Join with each key's rows spread over ``salt_count`` salt values, replicating its lookup rows to each.

    Sightings are salted by a hash of their UUID, which preserves predicate pushdown. Other rows are salted by
    their source partition id, which is stable across task retries.
    """
    has_row_key = _ROW_KEY in df.columns and _ROW_KEY not in keys
    salted = df.withColumn(
        "salt",
        F.pmod(F.hash(_ROW_KEY) if has_row_key else F.spark_partition_id(), salt_count),
    )
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df`` ahead of a shuffle.

    The Bloom filter is sized to the broadcast threshold regardless of the number of keys, so more keys only raise
    the false positive rate. Rows with the same key are kept or dropped together.
    """
    num_words = get_broadcast_threshold(df) // _FILTER_WORD_BYTES
    if num_words < 1 or fits_broadcast(df):
        return df
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (F.col("bloom_word") == word_index) & (
        F.col("bloom_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
