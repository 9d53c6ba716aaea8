"""Rule-based quality filtering: reject short or repetitive texts, then label lines as content or boilerplate."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.chain_crf import ChainCrf
from fieldtally.llm.execution import (
    Batches,
    repartition_if_small,
    select_id_and_text,
    map_batches,
    prepare_workers,
    sanitized_text,
)
from fieldtally.llm.training_sets import labelled_sample, verdicts

# Default line feature weights before training. Features range from 0 to 1; positive weights indicate boilerplate.
RULE_WEIGHTS = {
    "always": -1.5,
    "length": -3.0,
    "marks": 7.0,
    "capitals": 6.0,
    "digits": 5.0,
    "unfinished": 1.0,
    "duplicate": 5.0,
    "repetition": 3.0,
    "short_and_outermost": 0.5,
    "stock_phrase": 5.0,
}
RULE_MODEL = ChainCrf(tuple(RULE_WEIGHTS.values()), switch_cost=0.75)

# Phrases common in web page menus, banners and footers.
_BOILERPLATE_PHRASES = "cookies|privacy policy|terms of (use|service)|subscribe|sign (in|up)|log in|click here|javascript"
_SYMBOLS = b"#*$%&|<>"
_SPECIAL_CHARS = _SYMBOLS + b"!+/=@[\\]^_`{}~"
_SENTENCE_END = r"""[.!?:"”»)。！？।؟]\s*$"""
_LONG_LINE_WORDS = 40
_TEMPLATE_WORDS, _TEMPLATE_DOCUMENTS = 20, 3
_TRAINING_SEQUENCE_LINES = 128

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT_SCHEMA = ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + (
    ", base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    model: ChainCrf = RULE_MODEL
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class _LineBatch(NamedTuple):
    """The non-blank lines of a batch of texts, with their counts and features."""

    owner: np.ndarray
    number: np.ndarray
    text: pa.Array
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _count_bytes(lines: pa.Array, *byte_classes: bytes) -> list[np.ndarray]:
    """Return the number of matching bytes per line for each byte class."""
    data, offsets = arrays.texts_to_bytes(lines)
    match_idx = np.flatnonzero(
        np.isin(np.arange(256), list(b"".join(byte_classes))).take(data)
    )
    return [
        np.diff(
            np.searchsorted(
                match_idx[np.isin(data[match_idx], list(byte_class))], offsets
            )
        )
        for byte_class in byte_classes
    ]


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _extract_line_features(texts: pa.Array) -> _LineBatch:
    lines, doc_idx = arrays.flatten(pc.split_pattern(texts, "\n"))
    non_blank = _matches(lines, r"[^\x20\x09-\x0D]")
    lines = lines.filter(non_blank)
    line_numbers = arrays.places(arrays.run_lengths(doc_idx))[non_blank]
    doc_idx = doc_idx[non_blank]
    words, line_idx = arrays.split_words(lines)
    n_words = np.bincount(line_idx, minlength=len(lines))
    n_chars = np.bincount(
        line_idx,
        pc.utf8_length(words.dictionary).take(words.indices).to_numpy(),
        len(lines),
    )
    n_repeat_words = np.bincount(
        line_idx, arrays.trigram_repeat_counts(words, doc_idx[line_idx]) > 1, len(lines)
    )
    is_duplicate = ~arrays.run_starts(
        np.maximum.accumulate(arrays.codes(doc_idx * len(lines) + arrays.codes(lines)))
    )
    n_symbols, n_special, n_upper, n_digits = _count_bytes(
        lines, _SYMBOLS, _SPECIAL_CHARS, bytes(range(65, 91)), b"0123456789"
    )
    is_first_or_last = (
        arrays.run_starts(doc_idx) | arrays.run_starts(doc_idx[::-1])[::-1]
    )
    features = {
        "always": np.ones(len(lines)),
        "length": np.minimum(np.log(n_words) / np.log(_LONG_LINE_WORDS), 1),
        "marks": np.minimum(8 * n_special / n_chars, 1),
        "capitals": np.maximum(n_upper - n_words, 0) / n_chars,
        "digits": n_digits / n_chars,
        "unfinished": ~_matches(lines, _SENTENCE_END),
        "duplicate": is_duplicate,
        "repetition": n_repeat_words / n_words,
        "short_and_outermost": (n_words <= _TEMPLATE_WORDS) & is_first_or_last,
        "stock_phrase": _matches(lines, _BOILERPLATE_PHRASES)
        & (n_words < _LONG_LINE_WORDS),
    }
    counts = dict(
        zip(_COUNT_COLUMNS, (n_words, n_chars, n_symbols, is_duplicate, n_repeat_words))
    )
    return _LineBatch(
        doc_idx,
        line_numbers,
        lines,
        counts,
        np.column_stack([features[name] for name in RULE_WEIGHTS]),
    )


def _build_quality_report(text: Column, rules: QualityRules) -> Column:
    @F.arrow_udf(_REPORT_SCHEMA)
    def evaluate_texts(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(lines.owner, values, len(texts)).astype(np.int64)

        is_boilerplate = rules.model.viterbi(lines.features, lines.owner)
        report = {
            name: sum_by_document(values) for name, values in lines.counts.items()
        }
        n_words = report["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * report["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        content_share = sum_by_document(
            lines.counts["word_chars"] * ~is_boilerplate
        ) / np.maximum(report["word_chars"], 1)
        report |= {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": arrays.to_list_array(
                lines.number[is_boilerplate].astype(np.int32),
                sum_by_document(is_boilerplate),
            ),
        }
        return pa.record_batch(report).to_struct_array()

    return evaluate_texts(text)


def _extract_training_lines(batches: Batches) -> Batches:
    for batch in batches:
        lines = _extract_line_features(batch["text"])
        columns = {
            "number": lines.number,
            "digest": arrays.hash_texts(lines.text).view(np.int64),
        }
        columns |= {"n_words": lines.counts["n_words"]} | dict(
            zip(RULE_WEIGHTS, lines.features.T)
        )
        yield pa.record_batch(
            {name: batch[name].take(lines.owner) for name in ("lot", "good")} | columns
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Train the line model on at most ``max_lines`` lines from ``max_documents`` documents with a ``quality`` label.

    No line-level labels are needed. A line is treated as boilerplate if its document is labelled bad, if it
    duplicates an earlier line in that document, or if it is short and occurs in several documents. Training starts
    from the rule weights and keeps them where the sample gives no evidence, so with no labelled documents the
    result is ``RULE_MODEL``.
    """
    schema = "lot long, good boolean, number long, digest long, n_words long"
    schema += "".join(f", {name} double" for name in RULE_WEIGHTS)
    lines = map_batches(
        labelled_sample(docs, verdicts(labels), max_documents),
        _extract_training_lines,
        schema,
    )
    sample = lines.orderBy("lot", "number").limit(max_lines).toArrow().to_pandas()
    is_frequent = (
        sample.groupby("digest").lot.transform("nunique") >= _TEMPLATE_DOCUMENTS
    )
    is_boilerplate = (
        ~sample.good
        | (sample.duplicate > 0)
        | (is_frequent & (sample.n_words <= _TEMPLATE_WORDS))
    )
    sequence_ids = np.cumsum(
        arrays.places(arrays.run_lengths(sample.lot.to_numpy()))
        % _TRAINING_SEQUENCE_LINES
        == 0
    )
    return RULE_MODEL.refit(
        sample[list(RULE_WEIGHTS)].to_numpy(float),
        sequence_ids,
        is_boilerplate.to_numpy(bool),
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, pass/fail flags and zero-based ``boilerplate_lines`` for each row.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    words in trigrams that occur more than once. ``base_failed`` is set if there are too few words or too many
    repeated words. Otherwise a document is ``kept`` if its ``content_share``, the fraction of word characters in
    lines that Viterbi decoding labels as content, meets the threshold. Decoding ties resolve to content.

    Null or blank texts have all-zero counts and fail. Each row is evaluated independently on its full text,
    regardless of its id or any duplicates. Other columns are ignored. Large inputs are not shuffled.
    """
    prepare_workers(docs.sparkSession)
    reports = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", _build_quality_report(F.col("text"), rules).alias("report")
    )
    return reports.select("doc_id", "report.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as ``kept``, unchanged."""
    prepare_workers(docs.sparkSession)
    return docs.where(_build_quality_report(sanitized_text(), rules)["kept"])
