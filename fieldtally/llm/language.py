"""Language identification using words with character n-gram backoff (Jauhiainen et al., 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words get the mean score of
their known character n-grams, at the largest n with a match. The language with the highest total score is predicted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.execution import (
    Batches,
    repartition_if_small,
    select_id_and_text,
    map_batches,
    store_step,
    sanitized_text,
)
from fieldtally.operators.joins import lookup

UNDETERMINED = "und"
LONGEST_NGRAM = 5

_WHOLE_WORD = 0
# Each task buffers this many rows of counts before pre-aggregating them and flushing to the shuffle.
_MAX_BUFFERED_ROWS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Sparse (CSR) feature-by-language matrix of log frequencies above the floor, with row offsets in ``starts``."""

    languages: list[str]
    features: pd.Index
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def _mean_gains(
        self, hashes: np.ndarray, word_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain of known features per language and word, and a mask of words with a known feature."""
        feature_idx = self.features.get_indexer(hashes.view(np.int64))
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        entry_counts = self.starts[feature_idx + 1] - self.starts[feature_idx]
        entry_idx = np.repeat(self.starts[feature_idx], entry_counts) + arrays.places(
            entry_counts
        )
        bins = self.language[entry_idx] * n_words + np.repeat(word_idx, entry_counts)
        sums = np.bincount(
            bins, self.gain[entry_idx], len(self.languages) * n_words
        ).reshape(len(self.languages), n_words)
        known_counts = np.bincount(word_idx, minlength=n_words)
        return sums / np.maximum(known_counts, 1), known_counts > 0

    def word_scores(self, words: pa.Array) -> np.ndarray:
        scores, is_scored = self._mean_gains(
            arrays.hash_texts(words), np.arange(len(words)), len(words)
        )
        oov_idx = np.flatnonzero(~is_scored)
        for hashes, word_idx in reversed(list(_character_ngrams(words.take(oov_idx)))):
            needs_score = ~is_scored[oov_idx[word_idx]]
            gains, has_match = self._mean_gains(
                hashes[needs_score], word_idx[needs_score], len(oov_idx)
            )
            scores[:, oov_idx[has_match]], is_scored[oov_idx[has_match]] = (
                gains[:, has_match],
                True,
            )
        return scores

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            words, text_idx = _letter_words(texts)
            word_idx = words.indices.to_numpy()
            sums = np.array(
                [
                    np.bincount(text_idx, row[word_idx], len(texts))
                    for row in self.word_scores(words.dictionary)
                ]
            )
            # Words in a text are highly correlated, so divide the scores by the square root of the word count.
            logits = (sums - sums.max(axis=0)) / np.sqrt(
                np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
            )
            best[has_letter], score[has_letter] = (
                sums.argmax(axis=0)[has_letter],
                1 / np.exp(logits).sum(axis=0)[has_letter],
            )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": pa.array(score),
        }


def _letter_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return arrays.split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " ")
    )


def _character_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-gram hashes of space-padded words and their word indices, in order of increasing n."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    ngrams = arrays.ngram_hashes(code_points, word_idx, LONGEST_NGRAM)
    yield tuple(part[code_points != ord(" ")] for part in next(ngrams))
    yield from ngrams


def _sum_counts(tables: Iterator[pa.Table]) -> Batches:
    """Yield partial sums of the last column, ``count``, grouped by all other columns, using a bounded buffer."""

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = buffer[0].column_names[:-1]
        sums = (
            pa.concat_tables(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select([*keys, "count_sum"])
            .rename_columns([*keys, "count"])
            .to_batches()
        )

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield from aggregate_buffer(buffer)
            buffer = []
    if buffer:
        yield from aggregate_buffer(buffer)


def _aggregate_counts(
    df: DataFrame, count_fn: Callable[[Batches], Iterator[pa.Table]], keys: str
) -> DataFrame:
    """Apply ``count_fn`` to all batches and sum the counts, grouped by the columns in the DDL schema ``keys``."""
    partial_counts = map_batches(
        df, lambda batches: _sum_counts(count_fn(batches)), f"{keys}, count long"
    )
    return partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def _word_counts(batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words, _ = _letter_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            counts = np.bincount(words.indices.to_numpy())
            yield pa.table(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "word": words.dictionary,
                    "count": counts,
                }
            )


def _feature_counts(batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        whole_words = (arrays.hash_texts(batch["word"]), np.arange(len(batch)))
        for n, (hashes, word_idx) in enumerate(
            [whole_words, *_character_ngrams(batch["word"])], _WHOLE_WORD
        ):
            keys = {
                "n": np.full(len(word_idx), n, np.int32),
                "feature": hashes.view(np.int64),
            }
            yield pa.table(
                {
                    "lang": batch["lang"].take(word_idx),
                    **keys,
                    "count": batch["count"].take(word_idx),
                }
            )


def fit_language_model(
    docs: DataFrame, min_frequency: float = 2e-6, max_entries: int = 10_000_000
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of rows with a non-null ``lang``.

    Words are lower-cased runs of letters. Each language keeps the features whose relative frequency within their type
    (word or n-gram length) is at least ``min_frequency``, so it has at most ``6 / min_frequency`` entries regardless
    of corpus size. All other features are assigned half that frequency. Raises ``ValueError`` instead of collecting a
    model with more than ``max_entries`` entries to the driver.
    """
    texts = docs.where(F.col("lang").isNotNull()).select(
        sanitized_text().alias("text"), F.col("lang").cast("string")
    )
    words = _aggregate_counts(
        repartition_if_small(texts), _word_counts, "lang string, word string"
    )
    counts = store_step(
        _aggregate_counts(words, _feature_counts, "lang string, n int, feature long"),
        "language-counts",
    )
    totals = store_step(
        counts.groupBy("lang", "n").agg(F.sum("count").alias("total")),
        "language-totals",
    )
    frequency_ratio = F.col("count") / F.col("total") / min_frequency
    entries = lookup(counts, totals, ["lang", "n"]).where(frequency_ratio >= 1)
    entries = entries.select(
        "feature", "lang", F.log(2 * frequency_ratio).alias("gain")
    )
    if entries.count() > max_entries:
        raise ValueError(
            f"the language model has over {max_entries} entries; raise min_frequency"
        )
    table = entries.toArrow().sort_by([("feature", "ascending"), ("lang", "ascending")])
    languages = sorted(table["lang"].unique().to_pylist())
    features = table["feature"].to_numpy()
    first_idx = np.flatnonzero(arrays.run_starts(features))
    language_idx = (
        pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
        .to_numpy()
        .astype(np.int64)
    )
    starts = np.append(first_idx, len(features))
    return LanguageModel(
        languages,
        pd.Index(features[first_idx]),
        starts,
        language_idx,
        table["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` for the full text, and a confidence ``score`` between 0 and 1 for each row.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties, such
    as for a text in an unknown script, resolve to the first language in code point order, with the lowest possible
    confidence. Ids, duplicate rows and other columns do not affect predictions.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **model_broadcast.value.identify(batch["text"]),
                }
            )

    return map_batches(
        repartition_if_small(select_id_and_text(docs)),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )
