"""Build a word-set signature for each line of a corpus, for use in a set-similarity join.

A word's *token* holds its corpus frequency level in the high bits and its hash in the low bits, so rare words sort
first. Words are counted in a fixed number of hash slots, which bounds the size of the level table each task holds.

A non-blank line's signature consists of its ``size``, a ``digest`` of its word set, a 128-bit parity bitmap of its
tokens' low bits, and its ``prefix``: 31 bits of each leading token, at least one of which any similar line must share.
The native and Arrow implementations produce the same matches.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.execution import Batches, map_batches

# Columns that identify a line, in the sort order that determines which of two lines is earlier.
DOCUMENT_KEY = ["doc", "version"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]

# The subquery table is deserialized with the plan in every task, so it must be smaller than the broadcast table.
_SUBQUERY_SLOTS, _BROADCAST_SLOTS = 2**19, 2**23
_SLOTS_PER_ROW = 2**12
_HASH_BITS = 56
_SIGNATURE_SCHEMA = "doc long, version long, line_no int, size int, digest long, parity_0 long, parity_1 long, prefix array<int>"


def explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _split_line(line_col: str) -> Column:
    """Split a line into words, possibly with empty strings. Space-delimited lines skip the much slower regex match."""
    has_other_whitespace = reduce(
        or_, (F.col(line_col).contains(char) for char in "\t\v\f\r")
    )
    return F.when(
        has_other_whitespace, F.regexp_extract_all(line_col, F.lit(r"\S+"), 0)
    ).otherwise(F.split(line_col, " "))


def tokenize_line(line_col: str) -> Column:
    return F.array_remove(_split_line(line_col), "")


@contextmanager
def hashed_lines(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield each line's key, ``digest`` and ``codes``, persisted to disk within the context to tokenize only once.

    ``codes`` holds the upper 32 bits of each distinct word's hash, ascending. Words sharing a code count separately.
    """
    hashes = F.array_distinct(
        F.transform(_split_line("line"), lambda word: F.xxhash64(word))
    )
    lines = explode_lines(texts).select(
        *LINE_KEY,
        F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit("")))).alias("hashes"),
    )
    codes_sql = "transform(hashes, hashed -> int(shiftright(hashed, 32)))"
    lines = lines.selectExpr(
        *LINE_KEY, "xxhash64(hashes) AS digest", f"{codes_sql} AS codes"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        yield lines
    finally:
        lines.unpersist(blocking=True)


def _subquery_levels(lines: DataFrame) -> Column:
    """Return each slot's ``level << 32`` as a scalar subquery. A literal would be inlined in every copy of the plan."""
    spark = lines.sparkSession
    # Each task emits a partial count for nearly every slot regardless of input size, so run one task per core.
    codes = lines.coalesce(spark.sparkContext.defaultParallelism).select(
        F.explode("codes").alias("code")
    )
    counts = codes.groupBy(F.expr(f"code & {_SUBQUERY_SLOTS - 1} AS slot")).count()
    blocks = counts.groupBy(
        F.expr("int(2 * log2(count))"), F.expr(f"slot DIV {_SLOTS_PER_ROW}")
    )
    level_table = np.zeros(_SUBQUERY_SLOTS, np.int64)
    for level, _, slots in blocks.agg(F.collect_list("slot")).collect():
        level_table[slots] = level << 32
    return spark.createDataFrame(pa.table({"levels": [level_table]})).scalar()


def build_signatures_native(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Build line signatures from the output of :func:`hashed_lines`, using only built-in Spark functions.

    Higher-order functions and all their arguments are interpreted, so the lambdas are kept short and sorting runs
    in an earlier projection that supports codegen. A code's sign selects its half of the parity bitmap.
    """

    def to_token(code: Column) -> Column:
        # Levels are never null, but Spark only sorts an array without boxing if its elements are non-nullable.
        return (
            F.coalesce(F.col("levels")[code.bitwiseAND(_SUBQUERY_SLOTS - 1)], F.lit(0))
            + code
        )

    # Lambdas cannot contain subqueries, so use a column. It is referenced only once, so it is not copied into rows.
    non_blank_lines = lines.filter("size(codes) > 0").withColumn(
        "levels", _subquery_levels(lines)
    )
    tokenized = non_blank_lines.select(
        *lines.columns,
        F.size("codes").alias("size"),
        F.sort_array(F.transform("codes", to_token)).alias("tokens"),
        F.expr("int(array_position(sort_array(concat(codes, array(0))), 0)) - 1").alias(
            "negatives"
        ),
    )
    max_missing_sql = f"int(size(tokens) * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator})"
    parity_template = (
        "aggregate(slice(codes, {}), 0L, (bits, code) -> bits ^ shiftleft(1L, code))"
    )
    return tokenized.selectExpr(
        *LINE_KEY,
        "size",
        "digest",
        f"{parity_template.format('1, negatives')} AS parity_0",
        f"{parity_template.format('negatives + 1, size')} AS parity_1",
        f"transform(slice(tokens, 1, {max_missing_sql} + 1), one -> int(one & {2**31 - 1}L)) AS prefix",
    )


def _count_words_in_partition(batches: Batches) -> Batches:
    counts = np.zeros(_BROADCAST_SLOTS, np.uint32)
    for batch in batches:
        words, _ = arrays.split_words(batch["text"].drop_null())
        occurrences = np.bincount(words.indices.to_numpy()).astype(np.uint32)
        np.add.at(
            counts, arrays.hash_texts(words.dictionary) % _BROADCAST_SLOTS, occurrences
        )
    blocks = counts.reshape(-1, _SLOTS_PER_ROW)
    for block_ids in np.array_split(np.flatnonzero(blocks.any(axis=1)), 16):
        packed = arrays.bytes_to_texts(
            blocks[block_ids], np.arange(len(block_ids) + 1) * blocks[0].nbytes
        )
        yield pa.record_batch({"stretch": block_ids, "counts": packed})


def _block_frequency_levels(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, counts in zip(*batch.to_pydict().values()):
            totals[block_id] = totals.get(block_id, 0.0) + np.frombuffer(
                counts, np.uint32
            )
    for block_id, counts in totals.items():
        levels = (2 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        yield pa.record_batch({"stretch": [block_id], "levels": [levels.tobytes()]})


def _collect_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Collect each slot's frequency level. Counts are shuffled in blocks, which is much cheaper than a row per slot."""
    counts = map_batches(
        texts.select("text"), _count_words_in_partition, "stretch long, counts binary"
    ).repartition("stretch")
    level_table = np.zeros(
        (_BROADCAST_SLOTS // _SLOTS_PER_ROW, _SLOTS_PER_ROW), np.uint8
    )
    for block_id, levels in map_batches(
        counts, _block_frequency_levels, "stretch long, levels binary"
    ).collect():
        level_table[block_id] = np.frombuffer(levels, np.uint8)
    return level_table.ravel()


def _build_batch_signatures(
    batch: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    lines, row_idx = arrays.flatten(pc.split_pattern(batch["text"].fill_null(""), "\n"))
    words, line_idx = arrays.split_words(lines)
    hashes = arrays.hash_texts(words.dictionary)
    vocab_tokens = (
        levels[hashes % _BROADCAST_SLOTS].astype(np.uint64) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    sorted_tokens, rank = np.unique(vocab_tokens.view(np.int64), return_inverse=True)
    line_rank_pairs = arrays.sorted_distinct(
        line_idx << 32 | rank[words.indices.to_numpy()]
    )
    line_idx, tokens = line_rank_pairs >> 32, sorted_tokens[line_rank_pairs & 2**32 - 1]
    starts = np.flatnonzero(arrays.run_starts(line_idx))
    sizes = arrays.run_lengths(line_idx)
    bits = 1 << (tokens & 63)
    upper_bits = bits * (tokens >> 6 & 1)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefix = tokens[np.repeat(starts, prefix_lengths) + arrays.places(prefix_lengths)]
    # A level 0 word occurs only once in the corpus, so no other line can share it.
    is_repeated = prefix >> _HASH_BITS > 0
    signatures = {
        "line_no": arrays.places(arrays.run_lengths(row_idx))[line_idx[starts]].astype(
            np.int32
        ),
        "size": sizes.astype(np.int32),
        "digest": np.add.reduceat(tokens, starts),
        "parity_0": np.bitwise_xor.reduceat(bits ^ upper_bits, starts),
        "parity_1": np.bitwise_xor.reduceat(upper_bits, starts),
        "prefix": arrays.to_list_array(
            (prefix[is_repeated] & 2**31 - 1).astype(np.int32),
            np.add.reduceat(is_repeated, np.cumsum(prefix_lengths) - prefix_lengths),
        ),
    }
    return pa.record_batch(
        {name: batch[name].take(row_idx[line_idx[starts]]) for name in DOCUMENT_KEY}
        | signatures
    )


def build_signatures_arrow(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Build line signatures in Arrow batches. This is faster, as Spark interprets its array functions per element."""
    levels = texts.sparkSession.sparkContext.broadcast(_collect_frequency_levels(texts))

    def build_signatures(batches: Batches) -> Batches:
        return (
            _build_batch_signatures(batch, levels.value, threshold) for batch in batches
        )

    return map_batches(texts, build_signatures, _SIGNATURE_SCHEMA)
