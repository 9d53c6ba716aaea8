import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from fieldtally.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    random_sentence,
)

LANGUAGES = sorted(SYLLABLES)


def _extract_features(word: str, n: int) -> list[str]:
    """Return the word's character n-grams, or the whole word when ``n`` is 6."""
    padded = f" {word} " if n > 1 else word
    return [word] if n == 6 else [padded[i : i + n] for i in range(len(padded) - n + 1)]


def test_identifies_holdout_languages_and_returns_und_for_text_without_letters(spark):
    rng = random.Random(1)
    train_rows = [
        (n, prose(rng, 2, LANGUAGES[n % 3]), LANGUAGES[n % 3], None) for n in range(30)
    ]
    model = fit_language_model(documents(spark, train_rows + EDGE_CASE_ROWS))
    holdout_rows = [
        (n, random_sentence(rng, 3, LANGUAGES[n % 3]), "wrong", None) for n in range(90)
    ]
    holdout_rows += [(90, prose(rng, 12_000), None, None), (100, "蛙", None, None)]
    predictions = identify_languages(
        documents(spark, holdout_rows + EDGE_CASE_ROWS), model
    ).collect()
    by_id = {doc_id: (lang, score) for doc_id, lang, score in predictions}
    assert len(predictions) == len(holdout_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[n][0] for n in range(91)] == [LANGUAGES[n % 3] for n in range(91)]
    assert {by_id[doc_id] for doc_id in (9001, 9002, 9003, -(2**63))} == {("und", 0)}
    assert by_id[100] == ("aa", pytest.approx(1 / 3))


def test_word_scores_back_off_to_longest_known_ngram(shuffling_spark):
    texts = {"x": "river river rain over", "y": "river rose roses"}
    model = fit_language_model(
        documents(shuffling_spark, [(1, texts[lang], lang, None) for lang in texts]),
        1e-3,
    )

    def compute_expected_scores(word: str) -> list[float]:
        for n in range(6, 0, -1):
            counts = [
                Counter(
                    ngram
                    for token in text.split()
                    for ngram in _extract_features(token, n)
                )
                for text in texts.values()
            ]
            if in_vocab := [
                ngram
                for ngram in _extract_features(word, n)
                if any(ngram in count for count in counts)
            ]:
                log_ratios = (
                    [
                        math.log(max(count[ngram] / count.total() / 5e-4, 1))
                        for ngram in in_vocab
                    ]
                    for count in counts
                )
                return [sum(ratios) / len(in_vocab) for ratios in log_ratios]
        return [0, 0]

    words = ["river", "rain", "rivers", "prose", "aim", "zvz", "qq"]
    for word, scores in zip(words, model.word_scores(pa.array(words)).T):
        assert scores == pytest.approx(compute_expected_scores(word))


def test_empty_model_returns_und_and_oversized_model_raises(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("lang IS NULL"))
    )
    assert {row[1:] for row in predictions.collect()} == {("und", 0)}
    with pytest.raises(ValueError, match="min_frequency"):
        fit_language_model(docs, max_entries=10)
