"""Vectorized Arrow and NumPy operations. List columns are held as flat items plus each item's parent row index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldtally.llm.execution import Batches

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list items and the parent row index of each."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )


def to_list_array(items: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive items into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(items)
    )


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position in its list, for consecutive lists of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_starts(values)), append=len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, content = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and their parent row indices."""
    tokens, row_idx = flatten(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(non_empty).dictionary_encode(), row_idx[non_empty]


def hash_texts(texts: pa.Array) -> np.ndarray:
    contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(texts))


def ngram_hashes(
    items: np.ndarray, row_idx: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_n``, yield the hash and parent row index of every n-gram within a single row."""
    hashes = np.ones(len(items), np.uint64)
    for shift in range(max_n):
        last_items = items[shift:]
        hashes = (hashes[: len(last_items)] + last_items) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        same_row = row_idx[: len(last_items)] == row_idx[shift:]
        yield hashes[same_row], row_idx[shift:][same_row]


def trigram_repeat_counts(words: pa.DictionaryArray, row_idx: np.ndarray) -> np.ndarray:
    """Return, for each word, the highest within-row count of any trigram covering it, or 0 if there is none."""
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    trigram_ids = row_idx[:-2]
    for shift in range(3):
        trigram_ids = codes(
            trigram_ids * vocab_size + word_ids[shift : shift + len(trigram_ids)]
        )
    same_row = row_idx[:-2] == row_idx[2:]
    occurrences = (
        np.bincount(trigram_ids[same_row], minlength=len(trigram_ids))[trigram_ids]
        * same_row
    )
    max_counts = np.zeros(len(word_ids), np.int64)
    for shift in range(3):
        counts_view = max_counts[shift : shift + len(trigram_ids)]
        np.maximum(counts_view, occurrences, out=counts_view)
    return max_counts


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans two batches. Group sizes must be bounded."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        remainder = combined.slice(last_group_start)
        if last_group_start:
            yield combined.slice(0, last_group_start)
    if remainder is not None:
        yield remainder
