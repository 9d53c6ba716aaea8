"""Run ``tokenizers`` tokenizer files on executors, encoding each distinct word only once."""

import json
import os
import re
import string
from array import array
from functools import cached_property, lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fieldtally.llm import arrays
from fieldtally.sources import files

_REMEMBERED_BYTES = 16 * 2**20
_SLOTS = 2**21
_PIECES_PER_CALL = 512
_PLAIN_WORDS_PER_CALL = 64

# Split pattern of word-level BPE tokenizers. It drops whitespace and separates letters from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that never cross a boundary from ``_find_word_boundaries``, and pre-tokenizers that split there.
_LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Words that ``_BYTE_SPLITTER`` never splits. Ranges are explicit because Unicode versions differ between libraries.
_PLAIN_WORD = (
    "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ\u05d0-\u05ea\u0621-\u064aḀ-ỹぁ-ゖァ-ヺ一-龥가-힣]+$"
)
# The token for the NUL byte in byte-level vocabularies.
_ZERO_TOKEN = "Ā"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so executors do not need access to its path."""
    definition = (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return spark.sparkContext.broadcast(definition)


def _splits_at_words(definition: str) -> bool:
    """Return whether splitting text at ``_find_word_boundaries`` is known to leave its token ids unchanged."""
    config = json.loads(definition)
    normalizers = (
        config["normalizer"].get("normalizers", [config["normalizer"]])
        if config["normalizer"]
        else []
    )
    pre_tokenizer = (config["pre_tokenizer"] or {}).get(
        "pretokenizers", [config["pre_tokenizer"] or {}]
    )[0]
    is_word_level = pre_tokenizer == _WORD_SPLITTER
    return (
        (is_word_level or _BYTE_SPLITTER.items() <= pre_tokenizer.items())
        and all(
            step in _LOCAL_NORMALIZERS or is_word_level and step == _SQUEEZE_SPACES
            for step in normalizers
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
        )
    )


def _is_letter(content: np.ndarray) -> np.ndarray:
    lowercased = content | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def _find_word_boundaries(content: np.ndarray, punctuation: set[str]) -> np.ndarray:
    """Return a mask of the bytes that directly follow a word boundary.

    Boundaries fall before a space or newline that ends a word, between such a newline and an ASCII letter, and
    between an ASCII letter and a character in ``punctuation``.
    """
    padded = np.pad(content, (3, 0))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    after_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_letter = _is_letter(content)
    is_line_end = after_word & (content == ord("\n"))
    is_punct = np.frombuffer(
        content.tobytes().translate(
            bytes(chr(byte) in punctuation for byte in range(256))
        ),
        bool,
    )
    is_boundary = is_line_end | after_word & (content == ord(" "))
    is_boundary[1:] |= is_line_end[:-1] & is_letter[1:] | is_letter[:-1] & is_punct[1:]
    return is_boundary


def _without_pre_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a tokenizer without regex splitting, or None if it might encode NUL-separated plain words differently."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    added_tokens = pa.array(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        pa.string(),
    )
    if (
        tokenizer.normalizer is not None
        or not (isinstance(pre_tokenizer, ByteLevel) and isinstance(model, BPE))
        or any(
            (
                model.dropout,
                model.continuing_subword_prefix,
                model.end_of_word_suffix,
                model.ignore_merges,
            )
        )
        or not vocab.keys() >= set(ByteLevel.alphabet())
        or sum(_ZERO_TOKEN in token for token in vocab) > 1
        or pc.match_substring_regex(added_tokens, _PLAIN_WORD).true_count
    ):
        return None
    bpe_tokenizer = Tokenizer(model)
    bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return bpe_tokenizer


def _split_at(ids: np.ndarray, separator_id: int) -> pa.ListArray:
    """Split ``ids`` into lists terminated by ``separator_id``, dropping the separators."""
    ends = np.flatnonzero(ids == separator_id)
    return arrays.to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


class _PieceCache:
    """Cache of packed token ids for the first pieces seen, which include the common ones. Row 0 marks a cache miss.

    Each piece hashes to two candidate slots for its row index, so a lookup never scans the whole cache.
    """

    def __init__(self) -> None:
        self.pieces = self.ids = pa.array([b""], pa.binary())
        self._rows = np.zeros(_SLOTS, np.int32)

    def slots(self, pieces: pa.Array) -> np.ndarray:
        hashes = np.fromiter(
            map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64, len(pieces)
        )
        return hashes.view(np.uint32).reshape(-1, 2) % len(self._rows)

    def _confirmed(self, pieces: pa.Array, slot: np.ndarray) -> np.ndarray:
        rows = self._rows[slot]
        return rows * pc.equal(self.pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )

    def find(self, pieces: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each piece's row index. Bytes are compared, so hash collisions never cause false hits."""
        rows = self._confirmed(pieces, slots[:, 0])
        misses = np.flatnonzero(rows == 0)
        rows[misses] = self._confirmed(pieces.take(misses), slots[misses, 1])
        return rows

    def add(self, pieces: pa.Array, slots: np.ndarray, ids: pa.Array) -> None:
        """Cache the pieces that have a free slot, unless the batch would exceed the size limit."""
        if (
            self.pieces.nbytes + self.ids.nbytes + pieces.nbytes + ids.nbytes
            > _REMEMBERED_BYTES
        ):
            return
        slot = np.where(self._rows[slots[:, 0]] == 0, slots[:, 0], slots[:, 1])
        insertable = np.flatnonzero(self._rows[slot] == 0)
        if len(insertable):
            self._rows[slot[insertable]] = len(self.pieces) + np.arange(len(insertable))
            self.pieces = pa.concat_arrays([self.pieces, pieces.take(insertable)])
            self.ids = pa.concat_arrays([self.ids, ids.take(insertable)])


class Encoder:
    """Tokenizer wrapper that encodes without truncating, padding or adding special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._by_words = _splits_at_words(definition)
        added_tokens = (
            self.tokenizer.get_added_tokens_decoder().values() if self._by_words else []
        )
        literal_tokens = (
            token.content
            for token in added_tokens
            if not token.normalized and not token.single_word
        )
        self._divider = next(
            (
                content
                for content in literal_tokens
                if re.fullmatch(r"<\|\w+\|>", content)
            ),
            None,
        )
        # Never split inside an added token, or at an underscore, which added tokens treat as a word character.
        self._stops = set(string.punctuation).difference(
            "_", *(token.content for token in added_tokens)
        )
        self._merger = (
            _without_pre_tokenizer(self.tokenizer) if self._by_words else None
        )
        self._kind = np.dtype(np.uint16 if self.largest_id < 2**16 else np.uint32)
        self._known = _PieceCache()

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in one call by joining them with a special token, which no other token can span.

        Fall back to one call per piece if there is no suitable separator or a piece contains it.
        """
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        if self._divider:
            ids = self.encode_one(self._divider.join([*texts, ""]))
            lists = _split_at(ids, self.tokenizer.token_to_id(self._divider))
            if len(lists) == len(texts):
                return lists
        return pa.array(map(self.encode_one, texts), pa.list_(pa.int32()))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words without regex splitting, which costs more than the BPE merges.

        Each word is terminated by a NUL byte, which no token can span.
        """
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = array("i")
        for batch in batched(texts, _PLAIN_WORDS_PER_CALL):
            ids.fromlist(
                self._merger.encode_batch_fast(
                    ["\0".join([*batch, ""])], add_special_tokens=False
                )[0].ids
            )
        return _split_at(np.asarray(ids), self._merger.token_to_id(_ZERO_TOKEN))

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = np.zeros(len(pieces), bool)
        chunks = [pa.array([], pa.list_(pa.int32()))]
        if self._merger:
            is_plain = np.array(
                pc.match_substring_regex(pieces.cast(pa.string()), _PLAIN_WORD)
            )
            chunks.append(self._encode_plain(pieces.filter(is_plain)))
        remaining = pieces.filter(~is_plain)
        batches = (
            remaining.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(remaining), _PIECES_PER_CALL)
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([*chunks, *map(self._encode_each, batches)]).take(
            indices
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's ids packed as bytes, which copy faster than lists. Only cache misses are tokenized."""
        slots = self._known.slots(pieces)
        rows = self._known.find(pieces, slots)
        is_new = rows == 0
        new_pieces = pieces.filter(is_new)
        ids = pack_ids(self._encode_new(new_pieces), self._kind)
        self._known.add(new_pieces, slots[is_new], ids)
        indices = np.arange(len(pieces))
        indices[is_new] = len(pieces) + np.arange(len(new_pieces))
        return pa.concat_arrays([self._known.ids.take(rows), ids]).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, exactly as if it were encoded in one call."""
        content, text_offsets = arrays.texts_to_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_words:
            is_boundary[:-1] = _find_word_boundaries(content, self._stops)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.bytes_to_texts(content, boundaries).dictionary_encode()
        packed, packed_offsets = arrays.texts_to_bytes(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        lengths = (
            np.diff(packed_offsets[np.searchsorted(boundaries, text_offsets)])
            // self._kind.itemsize
        )
        return arrays.to_list_array(packed.view(self._kind).astype(np.int32), lengths)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Id-to-token lookup array, with nulls for unassigned ids and for ``largest_id + 1``."""
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.largest_id + 2)), pa.string()
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the known tokens with spaces."""
        if self.tokenizer.decoder:
            rows = (row.values.to_numpy().tolist() for row in lists)
            return pa.array(
                [self.tokenizer.decode(row, skip_special_tokens=False) for row in rows],
                pa.string(),
            )
        ids, row_indices = arrays.flatten(lists)
        tokens = self._spellings.take(np.minimum(ids.to_numpy(), self.largest_id + 1))
        lengths = np.bincount(
            row_indices[tokens.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(lists),
        )
        return pc.binary_join(arrays.to_list_array(tokens.drop_null(), lengths), " ")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's cached encoder. Tokenizer threading defaults to off, as Spark parallelizes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def pack_ids(lists: pa.ListArray, kind: str | np.dtype = "<u4") -> pa.Array:
    """Pack each list of ids into bytes that Spark can hash natively, as little-endian uint32 by default."""
    ids = lists.flatten().to_numpy().astype(kind)
    offsets = lists.offsets.to_numpy()
    return arrays.bytes_to_texts(ids, ids.itemsize * (offsets - offsets[0]))
