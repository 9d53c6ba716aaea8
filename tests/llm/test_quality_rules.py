import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from fieldtally.llm.chain_crf import ChainCrf, negative_log_likelihood
from fieldtally.llm.quality_rules import (
    RULE_MODEL,
    QualityRules,
    fit_line_model,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    corrupt_text,
    numbered,
    prose,
    random_sentence,
    sorted_rows,
    split_words,
)


def _compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def _score(emissions: np.ndarray, transition_cost: float, labels) -> float:
    return emissions @ labels - transition_cost * np.count_nonzero(np.diff(labels))


def test_metrics_match_python_reference_and_filter_uses_kept_flag(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "é#", " ", " ", "\n", "\r"], k=rng.randint(0, 300))
        )
        for _ in range(200)
    ]
    vocab = [f"w{number}" for number in range(100)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:75] + vocab[:25],
        vocab[:74] + vocab[:25],
    ]
    rows = (
        numbered(
            [
                *random_texts,
                *map(" ".join, boundary_cases),
                prose(rng),
                prose(rng, 12_000),
            ]
        )
        + EDGE_CASE_ROWS
    )
    docs = documents(spark, rows)
    actual = evaluate_documents(docs).collect()
    assert sorted_rows(row[:7] for row in actual) == sorted_rows(
        (doc_id, *_compute_base_metrics(text)) for doc_id, text, *_ in rows
    )
    kept_ids = {row.doc_id for row in actual if row.kept}
    assert kept_ids >= {204, 205} and not any(
        row.kept and row.base_failed for row in actual
    )
    assert sorted(filter_by_quality(docs).collect()) == [
        row for row in docs.collect() if row.doc_id in kept_ids
    ]


def test_labels_lines_in_context_and_filters_by_content_ratio(spark):
    rng = random.Random(2)
    menu = ["HOME | NEWS | SHOP", "Our team", "Sign in >> Subscribe"]
    body = [random_sentence(rng, 40), "Our work", "", random_sentence(rng, 40)]
    listing = [" | ".join(split_words(random_sentence(rng, 100)))]
    texts = ["\n".join(menu + body + ["We use cookies"]), "\n".join(body + listing)]
    page, list_page = (
        evaluate_documents(documents(spark, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert page.boilerplate_lines == [0, 1, 2, 7] and page.kept
    assert (
        list_page.boilerplate_lines == [4]
        and not list_page.kept
        and not list_page.base_failed
    )


def test_trained_model_classifies_held_out_documents(spark):
    rng = random.Random(3)
    texts = [prose(rng) if n % 4 else corrupt_text(rng, prose(rng)) for n in range(300)]
    docs = documents(spark, numbered(texts) + EDGE_CASE_ROWS)
    labels = [(n, int(n % 4 > 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (9001, 0),
        (9006, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_line_model(docs, labels)
    assert model != RULE_MODEL == fit_line_model(docs, labels.limit(0))
    held_out = evaluate_documents(
        docs.filter("doc_id BETWEEN 150 AND 299"), QualityRules(model)
    ).collect()
    assert [row.kept for row in held_out] == [row.doc_id % 4 > 0 for row in held_out]


@pytest.mark.parametrize("cost", [-0.5, 0.0, 1.5])
def test_viterbi_and_likelihood_match_brute_force(cost):
    rng = np.random.default_rng(4)
    lengths = [1, 6, 2, 7, 1]
    seq_ids = np.repeat(np.arange(5), lengths)
    features = rng.normal(size=(len(seq_ids), 2))
    true_labels = rng.random(len(seq_ids)) < 0.5
    best_labels, expected_loss = [], 0.0
    for seq_id, length in enumerate(lengths):
        emissions = features[seq_ids == seq_id] @ (1.0, -2.0)
        scores = {
            labels: _score(emissions, cost, labels)
            for labels in product((0, 1), repeat=length)
        }
        best_labels += max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - _score(
            emissions, cost, true_labels[seq_ids == seq_id]
        )
    assert (
        ChainCrf((1.0, -2.0), cost).viterbi(features, seq_ids).tolist() == best_labels
    )

    params = np.array([1.0, -2.0, cost])
    loss, gradient = negative_log_likelihood(params, features, seq_ids, true_labels)
    perturbed_losses = [
        negative_log_likelihood(params + 1e-6 * axis, features, seq_ids, true_labels)[0]
        for axis in np.eye(3)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )
