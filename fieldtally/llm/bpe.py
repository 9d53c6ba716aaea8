"""Distributed BPE encoding by tree concatenation, and BPE decoding.

Long texts are recursively split in half, ignoring word boundaries, and the resulting leaves are encoded in parallel
tasks. Adjacent spans are then merged bottom-up, re-encoding only a window around each boundary.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.arrays import to_list_array
from fieldtally.llm.execution import (
    Batches,
    repartition_if_small,
    select_id_and_text,
    map_batches,
    prepare_workers,
)
from fieldtally.llm.tokenizing import (
    Encoder,
    encoder_for,
    pack_ids,
    broadcast_tokenizer,
)

INITIAL_WINDOW_CHARS = 64
MIN_MATCHING_TOKENS = 8
OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}


class Span(NamedTuple):
    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text. Combining marks stay with their base character, as normalisation may reorder them."""
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _find_splice_point(
    span_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Return how many of a span's tokens the window replaces, or None if the encodings do not match yet.

    ``overlap_ids`` encodes the part of the span inside the window. All arrays are ordered away from the merge
    boundary: ``span_ids`` and ``overlap_ids`` start at it, and ``overlap_ids`` and ``window_ids`` end at the window's
    edge. Tokens at the edge may be wrong because it can split a word. Before those, all three arrays must share a run
    of tokens, which shows that neither the boundary nor the edge affects the encoding there.
    """
    num_replaced = _common_prefix_length(span_ids, overlap_ids)
    num_matching = (
        num_replaced
        + _common_prefix_length(overlap_ids[::-1], window_ids[::-1])
        - len(overlap_ids)
    )
    return num_replaced if num_matching >= MIN_MATCHING_TOKENS else None


def concatenate(left: Span, right: Span, encode: Callable[[str], np.ndarray]) -> Span:
    """Merge two adjacent spans, doubling the re-encoded window around their boundary until it matches both sides."""
    text = left.text + right.text
    window_chars = INITIAL_WINDOW_CHARS
    while window_chars < min(len(left.text), len(right.text)):
        tail = left.text[-window_chars:]
        head = right.text[:window_chars]
        tail_ids = encode(tail)
        head_ids = encode(head)
        window_ids = encode(tail + head)
        left_splice = _find_splice_point(
            left.ids[::-1], tail_ids[::-1], window_ids[::-1]
        )
        right_splice = _find_splice_point(right.ids, head_ids, window_ids)
        if left_splice and right_splice:
            boundary_ids = window_ids[
                len(tail_ids)
                - left_splice : len(window_ids)
                - len(head_ids)
                + right_splice
            ]
            return Span(
                text,
                np.concatenate(
                    [left.ids[:-left_splice], boundary_ids, right.ids[right_splice:]]
                ),
            )
        window_chars *= 2
    return Span(text, encode(text))


def join_tree(leaves: list[Span], encode: Callable[[str], np.ndarray]) -> Span:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return concatenate(
        join_tree(leaves[:middle], encode), join_tree(leaves[middle:], encode), encode
    )


def _encode_leaves(batch: pa.RecordBatch, encoder: Encoder) -> pa.ListArray:
    return encoder.encode(batch["text"])


def _join_trees(batch: pa.RecordBatch, encoder: Encoder) -> pa.ListArray:
    trees = (
        [Span(leaf["text"].as_py(), leaf["ids"].values.to_numpy()) for leaf in row]
        for row in batch["leaves"]
    )
    ids = [join_tree(leaves, encoder.encode_one).ids for leaves in trees]
    return to_list_array(np.concatenate(ids), np.array(list(map(len, ids))))


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    output_formats: Sequence[str] = ("ids",),
    leaf_chars: int = 16_384,
) -> DataFrame:
    """Return ``doc_id`` and the tokens of the full text for each row, without adding special tokens.

    ``output_formats`` selects the token columns: ``ids`` (an array), ``packed_ids`` (four little-endian bytes per id)
    or ``decoded`` (the round-tripped text). All are computed in one pass, so a task needs only one Python worker.

    Texts of up to ``leaf_chars`` bytes are encoded map-side as a single leaf. Null texts are treated as empty and
    have no ids. Each input row produces one output row regardless of its id, although duplicate long rows are encoded
    only once. Other columns are ignored.
    """
    if leaf_chars < 1 or not output_formats or set(output_formats) - set(OUTPUT_TYPES):
        raise ValueError(
            f"leaf_chars must be positive, and forms some of {list(OUTPUT_TYPES)}"
        )
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize(
        df: DataFrame, keep_cols: list[str], formats: Sequence[str], encode_fn: Callable
    ) -> DataFrame:
        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                encoder = encoder_for(tokenizer_broadcast.value)
                ids = encode_fn(batch, encoder)
                converters = {
                    "ids": lambda x: x,
                    "packed_ids": pack_ids,
                    "decoded": encoder.decode,
                }
                token_columns = {fmt: converters[fmt](ids) for fmt in formats}
                yield pa.record_batch(
                    {name: batch[name] for name in keep_cols} | token_columns
                )

        ddl_fields = [
            df.select(keep_cols).schema.toDDL(),
            *(f"{fmt} {OUTPUT_TYPES[fmt]}" for fmt in formats),
        ]
        return map_batches(df, encode_batches, ", ".join(ddl_fields))

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    texts = select_id_and_text(docs)
    is_long = F.octet_length("text") > leaf_chars
    text_hash = F.sha2("text", 256).alias("version")
    leaves = texts.filter(is_long).select(
        "doc_id", text_hash, split_texts("text").alias("leaves")
    )
    # Use an outer explode: with an inner one, Spark would run the UDF a second time to filter out empty arrays.
    leaves = leaves.select(
        "doc_id", "version", F.posexplode_outer("leaves").alias("place", "text")
    )
    leaves = leaves.groupBy(leaves.columns).agg(F.count("*").alias("repeats"))
    leaves = tokenize(leaves, leaves.columns, ["ids"], _encode_leaves)
    sorted_leaves = F.sort_array(F.collect_list(F.struct("place", "text", "ids")))
    trees = leaves.groupBy("doc_id", "version", "repeats").agg(
        sorted_leaves.alias("leaves")
    )
    long_docs = tokenize(trees, ["doc_id", "repeats"], output_formats, _join_trees)
    long_docs = long_docs.withColumn(
        "repeats", F.explode(F.sequence(F.lit(1), "repeats"))
    ).drop("repeats")
    return tokenize(
        repartition_if_small(texts.filter(~is_long)),
        ["doc_id"],
        output_formats,
        _encode_leaves,
    ).unionByName(long_docs)


def decoded(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """Decode a column of token id arrays to text, keeping special tokens. Null decodes to an empty string."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    prepare_workers(spark)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return encoder_for(tokenizer_broadcast.value).decode(id_lists)

    return decode(F.coalesce(ids, F.array()))
