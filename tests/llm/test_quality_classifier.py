import random

import numpy as np
import pyarrow as pa
import pytest

from fieldtally.llm import quality_classifier
from fieldtally.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    score_documents,
)
from fieldtally.operators import sizing
from fieldtally.sources.scratch import materialize
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    corrupt_text,
    numbered,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 0),
    (3, 1),
    (5, 7),
    (9001, 0),
    (9006, 1),
    (404_404, 1),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        prose(rng, rng.randint(1, 9), rng.choice(["aa", "bb"])) for _ in range(400)
    ]
    return numbered(
        [text if n % 4 else corrupt_text(rng, text) for n, text in enumerate(texts)]
    )


def _make_labels_df(spark, count: int):
    label_rows = [(n, int(n % 4 > 0)) for n in range(count)] + EDGE_CASE_LABELS
    return with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )


def test_classifies_held_out_documents_and_scores_edge_cases(any_spark, rows):
    docs = documents(
        any_spark,
        [*rows, *EDGE_CASE_ROWS, (401, prose(random.Random(2), 5000), None, None)],
    )
    scores = score_documents(
        docs,
        fit_quality_model(docs, _make_labels_df(any_spark, 250), max_documents=200),
    ).collect()
    assert len(scores) == docs.count() and all(0 < score < 1 for _, score in scores)
    correct = [
        (score >= 0.3) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if doc_id in range(250, 402)
    ]
    assert np.mean(correct) >= 0.97
    score_by_id = dict(scores)
    assert (
        score_by_id[9001] == score_by_id[9002] == score_by_id[9003]
        and score_by_id[401] > 0.5
    )


def test_scores_are_neutral_without_labels_and_higher_with_only_positive_labels(
    spark, rows
):
    docs = documents(spark, rows[:40])
    labels = _make_labels_df(spark, 40)
    assert {
        row.score
        for row in score_documents(
            docs, fit_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}
    positive_only_model = fit_quality_model(docs, labels.filter("quality = 1"))
    assert all(
        row.score > 0.5 for row in score_documents(docs, positive_only_model).collect()
    )


def test_counts_each_labelled_row_once_including_edge_cases(any_spark, rows):
    label_by_id = {
        0: False,
        1: True,
        2: True,
        9001: False,
        9002: True,
        9005: False,
        9006: True,
        404_404: True,
    }
    input_rows = [*rows[:8], *EDGE_CASE_ROWS]
    expected = np.zeros((2, quality_classifier.FEATURES))
    for doc_id, text, *_ in input_rows:
        if doc_id in label_by_id:
            features, _ = quality_classifier._extract_features(pa.array([text or ""]))
            expected[int(label_by_id[doc_id]), features] += 1
    labels = any_spark.createDataFrame(
        list(label_by_id.items()), "doc_id long, good boolean"
    )
    assert np.array_equal(
        quality_classifier._class_counts(documents(any_spark, input_rows), labels),
        expected,
    )
    assert not quality_classifier._class_counts(documents(any_spark, []), labels).any()


@pytest.mark.parametrize("tasks_per_core", [1, 2])
def test_partial_count_tasks_scale_with_corpus_size_not_input_partitions(
    spark, rows, monkeypatch, tasks_per_core
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    outputs = []
    map_batches = quality_classifier.map_batches
    monkeypatch.setattr(
        quality_classifier,
        "map_batches",
        lambda *args: outputs.append(map_batches(*args)) or outputs[-1],
    )
    if tasks_per_core > 1:
        monkeypatch.setattr(
            quality_classifier,
            "estimated_bytes",
            lambda _: tasks_per_core * cores * 128 * 2**20,
        )
    docs = materialize(documents(session, rows), "documents")
    quality_classifier._class_counts(
        docs, docs.selectExpr("doc_id", "doc_id % 4 > 0 AS good")
    )
    assert [df.rdd.getNumPartitions() for df in outputs] == [tasks_per_core * cores]


def test_skips_repartition_when_input_files_provide_enough_parallelism(
    spark, rows, monkeypatch
):
    docs = materialize(documents(spark, rows), "documents")
    monkeypatch.setattr(sizing, "_LEAST_BYTES_PER_TASK", 1)
    bytes_per_core = (
        sizing.estimated_bytes(docs) // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(sizing, "_THIN_BYTES_PER_CORE", bytes_per_core)
    outputs = []
    map_batches = quality_classifier.map_batches
    monkeypatch.setattr(
        quality_classifier,
        "map_batches",
        lambda *args: outputs.append(map_batches(*args)) or outputs[-1],
    )
    score_documents(docs, fit_quality_model(docs, _make_labels_df(spark, 40)))
    assert outputs and not any("RoundRobin" in get_query_plan(df) for df in outputs)


def test_coordinate_descent_finds_maximum_margin():
    """The points 2 and -2 are the support vectors, so the expected weight is 0.5."""
    examples = [
        (np.array([7]), np.array([value], np.float32)) for value in (2, 5, -2, -3)
    ]
    weights, intercept = dual_coordinate_descent(
        examples, np.array([1, 1, -1, -1]), cost=10
    )
    assert (weights[7], intercept) == pytest.approx(
        (0.5, 0), abs=0.05
    ) and np.count_nonzero(weights) == 1
