"""Test encoding, decoding and token files against the tokenizers library."""

import io
import json
import random
import string
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldtally.llm import tokenizing
from fieldtally.llm.bpe import (
    Span,
    decoded,
    encode_documents,
    split_into_leaves,
    join_tree,
)
from fieldtally.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from fieldtally.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from fieldtally.llm.token_files import read_token_files, write_token_files
from fieldtally.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, numbered, prose, sorted_rows

# Fragments with context-dependent tokenization: whitespace, contractions, special tokens, combining marks and jamo.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!1aAsΣİ蛙😀",
    "  ",
    "'re",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
]
EDGE_CASE_FRAGMENTS += [
    *"\u00a0\u0085\u1680\u2003\u2028\u3000\x1c\x00\u0301\u0323\u0338\u1100\u1161\u11a8"
]


def _generate_edge_case_texts(rng: random.Random, count: int) -> list[str]:
    alphabets = (
        rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(2, 12)) for _ in range(count)
    )
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 900))) for alphabet in alphabets
    ]
    runs = [
        1500 * fragment + "x"
        for fragment in ("a", "ab", " ", "\n", "=", "1", "'s", "蛙")
    ]
    return [
        *random_texts,
        *runs,
        "a" + 900 * "\u0323" + "\u0302",
        prose(rng, 9),
        prose(rng, 9).replace(" ", ""),
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request, tokenizer_dir):
    return f"{tokenizer_dir}/{request.param}"


def test_per_word_and_tree_encoding_match_full_text_encoding(tokenizer_file):
    reference = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(Path(tokenizer_file).read_text())
    texts = _generate_edge_case_texts(random.Random(1), 400)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts[::2]
    ] == expected[::2]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    for text, ids in zip(texts, expected):
        leaves = [
            Span(leaf, encoder.encode_one(leaf))
            for leaf in split_into_leaves(text, 300)
        ]
        assert join_tree(leaves, encoder.encode_one).ids.tolist() == ids


@pytest.mark.parametrize("separator", [" ", ""])
def test_join_tree_reencodes_only_short_windows(tokenizer_file, separator):
    encoder = Encoder(Path(tokenizer_file).read_text())
    window_lengths = []

    def encode_spy(window: str) -> np.ndarray:
        window_lengths.append(len(window))
        return encoder.encode_one(window)

    text = separator.join(prose(random.Random(2), 200).replace(".", "").split())
    join_tree(
        [
            Span(leaf, encoder.encode_one(leaf))
            for leaf in split_into_leaves(text, 4000)
        ],
        encode_spy,
    )
    assert 0 < max(window_lengths) <= 512


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    config = json.loads(Path(tokenizer_dir, BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "one, two.\nthree"
    assert encoder.encode(pa.array([text])).to_pylist() == [
        encoder.tokenizer.encode(text).ids
    ]


def _reference_token_ids(tokenizer_json: str, texts: list[str]) -> list[list[int]]:
    reference = Tokenizer.from_str(tokenizer_json)
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


def test_plain_words_skip_pre_tokenization(tokenizer_dir, monkeypatch):
    tokenizer_json = Path(tokenizer_dir, BYTE_TOKENIZER).read_text()
    rng = random.Random(5)
    encode_calls = []
    encoder = Encoder(tokenizer_json)
    encode_one = encoder.encode_one
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda text: encode_calls.append(text) or encode_one(text),
    )
    words = ["N" + "".join(rng.choices("aehnstäßéж蛙", k=8)) + "q" for _ in range(300)]
    texts = [f"{word}! {word}; {word}\n{word}? {word}'s" for word in words]
    assert encoder.encode(pa.array(texts)).to_pylist() == _reference_token_ids(
        tokenizer_json, texts
    )
    assert sorted("".join(encode_calls).split("<|endoftext|>")) == [
        "",
        "\n",
        "!",
        "'s",
        ";",
        "?",
    ]


def test_punctuation_and_unicode_characters_match_reference(tokenizer_file):
    tokenizer_json = Path(tokenizer_file).read_text()
    rng = random.Random(6)
    alphabets = (
        rng.sample([*EDGE_CASE_FRAGMENTS, *string.punctuation], 6) + [*"aZ \n"]
        for _ in range(500)
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for alphabet in alphabets
    ]
    texts += [
        f" th{chr(code_point)}e"
        for code_point in range(2**16)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert Encoder(tokenizer_json).encode(
        pa.array(texts)
    ).to_pylist() == _reference_token_ids(tokenizer_json, texts)


@pytest.mark.parametrize(
    "limit, value", [("_SLOTS", 1), ("_SLOTS", 64), ("_REMEMBERED_BYTES", 20_000)]
)
def test_word_cache_collisions_and_overflow_do_not_change_token_ids(
    tokenizer_file, monkeypatch, limit, value
):
    monkeypatch.setattr(tokenizing, limit, value)
    tokenizer_json = Path(tokenizer_file).read_text()
    texts = 2 * _generate_edge_case_texts(random.Random(7), 40)
    encoder = Encoder(tokenizer_json)
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == _reference_token_ids(tokenizer_json, texts)


def test_cached_words_are_not_reencoded(tokenizer_file, monkeypatch):
    encoder = Encoder(Path(tokenizer_file).read_text())
    cache_misses = []
    encoder.encode(pa.array([" newt"]))
    encode_new = encoder._encode_new
    monkeypatch.setattr(
        encoder,
        "_encode_new",
        lambda pieces: cache_misses.extend(pieces.to_pylist()) or encode_new(pieces),
    )
    encoder.encode(pa.array([" newt toad newt!"]))
    assert cache_misses == [b" toad", b"!"]


@pytest.mark.parametrize(
    "added, tokens, merges, settings",
    [
        (["newt"], [], [], {}),
        (["[end-of-list]", "a:b"], [], [], {}),
        ([], ["tĀ"], [["t", "Ā"]], {}),
        ([], ["Ġnewts"], [], {"ignore_merges": True}),
        ([], ["t</w>"], [], {"end_of_word_suffix": "</w>"}),
        ([], [*(f"unused{n}" for n in range(20_000)), "wq"], [["w", "q"]], {}),
    ],
)
def test_byte_level_tokenizer_variants_match_reference(
    tokenizer_dir, added, tokens, merges, settings
):
    config = json.loads(Path(tokenizer_dir, BYTE_TOKENIZER).read_text())
    model = config["model"]
    model["vocab"] |= {
        token: token_id
        for token_id, token in enumerate(
            ["<|endoftext|>", *tokens], len(model["vocab"])
        )
    }
    model |= settings | {"merges": merges + model["merges"]}
    reference = Tokenizer.from_str(json.dumps(config))
    reference.add_tokens(added)
    tokenizer_json = reference.to_str()
    texts = ["a newt, two newts\nnewt[end-of-list] a:b wq", "newt\0 t\0", ""]
    assert Encoder(tokenizer_json).encode(
        pa.array(texts)
    ).to_pylist() == _reference_token_ids(tokenizer_json, texts)


def test_document_encoding_and_decoding_match_reference(spark, tokenizer_file):
    reference, rows = Tokenizer.from_file(tokenizer_file), numbered(
        _generate_edge_case_texts(random.Random(3), 20)
    )
    rows += [
        rows[-1],
        (rows[-1][0], *rows[-2][1:]),
        (None, *rows[-2][1:]),
        *EDGE_CASE_ROWS,
    ]
    ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in rows
    ]
    encoded = encode_documents(documents(spark, rows), tokenizer_file, leaf_chars=400)
    actual = encoded.withColumn(
        "text", decoded(spark, F.col("ids"), tokenizer_file)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row, reference.decode(row[1], skip_special_tokens=False)) for row in ids
    )


@pytest.fixture
def written(spark, tokenizer_dir, tmp_path):
    """Write token files and return their directory and the expected (doc_id, token ids) pairs."""
    rng = random.Random(4)
    path = f"{tokenizer_dir}/{BYTE_TOKENIZER}"
    rows = (
        numbered([prose(rng, 1500 if n == 30 else 2) for n in range(40)])
        + EDGE_CASE_ROWS
    )
    reference = Tokenizer.from_file(path)
    write_token_files(
        documents(spark, rows[::-1]),
        f"{tmp_path}/my tokens",
        path,
        end_id=2,
        file_documents=7,
    )
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in rows
    ]
    return tmp_path / "my tokens", expected


def test_token_files_contain_all_documents_in_order_and_decompress_with_standard_zstd(
    spark, written
):
    token_dir, expected = written
    actual = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    assert sorted_rows((row.doc_id, row.ids) for row in actual) == sorted_rows(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in expected if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )
    compressed = b"".join(path.read_bytes() for path in sorted(token_dir.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in actual for token in row.ids
    ]


def test_only_requested_frames_of_listed_files_are_read(spark, written):
    token_dir, expected = written
    first, *_, last = sorted(token_dir.glob("*.zst"))
    # Simulate corruption: a flipped bit in the first frame, an empty file, and an orphan file from a failed attempt.
    content = bytearray(first.read_bytes())
    content[12] ^= 1
    first.write_bytes(content)
    last.write_bytes(b"")
    (token_dir / "tokens-000000-0000-lost.zst").write_bytes(content[:50])
    actual = read_token_files(spark, str(token_dir), [1, 20, -(2**40)]).select(
        "doc_id", "ids"
    )
    assert sorted(actual.collect()) == [expected[1], expected[20]]
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_files(spark, str(token_dir), [-(2**63)]).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(token_dir), "unused", end_id=2)


def test_rejects_truncated_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for payload in (b"", b"payload"):
        writer.append(payload)
    writer.finish(b"about")
    reader = FrameReader(stream)
    assert (reader.payload(1), reader.payload(0), reader.metadata) == (
        b"payload",
        b"",
        b"about",
    )
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))
