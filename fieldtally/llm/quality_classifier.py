"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each document is represented as a set of hashed word and word-shape n-grams. Each feature is scaled by its log-count
ratio between good and bad documents, and the vector is L2-normalised.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm import arrays
from fieldtally.llm.chain_crf import sigmoid
from fieldtally.llm.execution import (
    Batches,
    repartition_if_small,
    select_id_and_text,
    map_batches,
    store_step,
)
from fieldtally.llm.training_sets import labelled_sample, verdicts
from fieldtally.operators.joins import bloom_prefilter
from fieldtally.operators.sizing import estimated_bytes, fits_broadcast, spread
from fieldtally.session import task_count

FEATURE_BITS = 20
FEATURES = 2**FEATURE_BITS

# A word's shape is a bitmask of the byte classes it contains; all non-ASCII bytes share one extra class.
_BYTE_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_SHAPE_BITS = np.array(
    [
        next(
            (
                2 << bit
                for bit, byte_class in enumerate(_BYTE_KINDS)
                if chr(byte) in byte_class
            ),
            1,
        )
        for byte in range(256)
    ],
    np.uint64,
)
# The shape also encodes whether the word equals the previous one, and its trigram repeat count binned at these edges.
_REPEAT_STEPS = (2, 4, 8)

# A counting task emits up to FEATURES rows regardless of input size, so each reads this much of the stored corpus.
_BYTES_PER_COUNTING_TASK = 128 * 2**20

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 1000, 0.1

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The weights and intercept give the log odds of good quality."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        feature_ids, doc_idx = _extract_features(texts)
        values = self.ratios[feature_ids].astype(float)
        norms = np.sqrt(np.bincount(doc_idx, values**2, len(texts)))
        dot_products = np.bincount(
            doc_idx, values * self.weights[feature_ids], len(texts)
        )
        return sigmoid(dot_products / np.where(norms > 0, norms, 1) + self.intercept)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids (n-grams of up to two words or three shapes) and their text indices."""
    words, doc_idx = arrays.split_words(texts)
    word_ids = words.indices.to_numpy()
    data, offsets = arrays.texts_to_bytes(words.dictionary)
    equals_previous = ~(arrays.run_starts(word_ids) | arrays.run_starts(doc_idx))
    repeat_bits = (
        2 * np.digitize(arrays.trigram_repeat_counts(words, doc_idx), _REPEAT_STEPS)
        + equals_previous
    ).astype(np.uint64)
    shapes = (
        np.bitwise_or.reduceat(_SHAPE_BITS[data], offsets[:-1])[word_ids]
        << np.uint64(3)
        | repeat_bits
    )
    keys = [
        ngram_doc_idx << FEATURE_BITS
        | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for tokens, max_n in (
            (arrays.hash_texts(words.dictionary)[word_ids], 2),
            (shapes, 3),
        )
        for hashes, ngram_doc_idx in arrays.ngram_hashes(tokens, doc_idx, max_n)
    ]
    distinct_keys = arrays.sorted_distinct(np.concatenate(keys))
    return (distinct_keys & FEATURES - 1).astype(
        np.int32
    ), distinct_keys >> FEATURE_BITS


def _count_features_in_partition(batches: Batches) -> Batches:
    counts = np.zeros(2 * FEATURES, np.int64)
    for batch in batches:
        feature_ids, doc_idx = _extract_features(batch["text"])
        np.add.at(
            counts,
            batch["good"].to_numpy(zero_copy_only=False)[doc_idx] * FEATURES
            + feature_ids,
            1,
        )
    bad_counts, good_counts = counts.reshape(2, FEATURES)
    seen_ids = np.flatnonzero(bad_counts + good_counts)
    yield pa.record_batch(
        {
            "feature": seen_ids,
            "bad": bad_counts[seen_ids],
            "good": good_counts[seen_ids],
        }
    )


def _num_count_partitions(docs: DataFrame) -> int:
    """Return a partition count based on corpus size, capped at the shuffle partitions but at least one per core."""
    spark = docs.sparkSession
    partitions_by_size = math.ceil(estimated_bytes(docs) / _BYTES_PER_COUNTING_TASK)
    return max(
        min(partitions_by_size, task_count(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _class_counts(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return each feature's document frequency per class (bad, good). Only texts that may have a label are shuffled."""
    if fits_broadcast(labels):
        labelled_docs = select_id_and_text(repartition_if_small(docs)).join(
            F.broadcast(labels), "doc_id"
        )
    else:
        labelled_docs = bloom_prefilter(
            select_id_and_text(docs), labels, "doc_id"
        ).join(labels.hint("shuffle_hash"), "doc_id")
        labelled_docs = labelled_docs.coalesce(_num_count_partitions(docs))
    partial_counts = map_batches(
        labelled_docs, _count_features_in_partition, "feature long, bad long, good long"
    )
    # Features are already distinct within a task, so map-side aggregation would only waste memory.
    by_feature = spread(partial_counts, "feature").groupBy("feature")
    totals = by_feature.agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    ).toArrow()
    counts = np.zeros((2, FEATURES))
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    return counts


def _sample_features(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_entries: int
) -> pa.Table:
    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            feature_ids, doc_idx = _extract_features(batch["text"])
            feature_lists = arrays.to_list_array(
                feature_ids, np.bincount(doc_idx, minlength=len(batch))
            )
            yield batch.select(["lot", "good"]).append_column("features", feature_lists)

    sample = labelled_sample(docs, labels, max_documents)
    sample = store_step(
        map_batches(sample, featurize, "lot long, good boolean, features array<int>"),
        "svm-sample",
    )
    running_totals = sample.select(
        "lot", F.sum(F.size("features")).over(Window.orderBy("lot")).alias("entries")
    )
    within_limit = F.broadcast(running_totals.filter(F.col("entries") <= max_entries))
    return sample.join(within_limit, "lot", "left_semi").toArrow().sort_by("lot")


def _log_count_ratios(
    counts: np.ndarray, class_totals: np.ndarray, min_documents: int
) -> np.ndarray:
    """Return log-count ratios, smoothed in proportion to class size so that rarity alone is not penalised."""
    bad_freq, good_freq = (
        counts + 2 * class_totals / class_totals.sum()
    ) / class_totals
    return np.where(
        counts.sum(axis=0) >= min_documents, np.log(good_freq / bad_freq), 0
    ).astype(np.float32)


def dual_coordinate_descent(
    examples: Sequence[Example], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and intercept (Hsieh et al., 2008).

    Minimises half their squared L2 norm plus ``cost`` times the hinge loss. Each step solves for the dual variable
    of one example, given as its feature ids and values.
    """
    weights = np.zeros(FEATURES, np.float32)
    intercept = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for index in rng.permutation(len(examples)).tolist():
            (feature_ids, values), sign = examples[index], float(signs[index])
            curvature = float(values @ values) + 1
            gradient = (
                sign * (float(weights.take(feature_ids) @ values) + intercept) - 1
            )
            if (
                delta := min(max(duals[index] - gradient / curvature, 0), cost)
                - duals[index]
            ):
                duals[index] += delta
                weights[feature_ids] += delta * sign * values
                intercept += delta * sign
                max_update = max(max_update, abs(delta) * curvature)
        if max_update < _TOLERANCE * min(cost, 1):
            return weights, intercept
    raise ArithmeticError("dual coordinate descent did not converge; lower the cost")


def _calibrate(margins: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Fit the slope and offset that map margins to log odds (Platt scaling), weakly regularised towards 1 and 0."""
    targets = np.where(
        good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # A fixed upper bound on the Hessian guarantees that every step reduces the loss.
    params = prior
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    while (
        np.abs(
            step := inv_hessian_bound
            @ ((sigmoid(inputs @ params) - targets) @ inputs + params - prior)
        ).max()
        > 1e-5
    ):
        params = params - step
    return params


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_entries: int = 10_000_000,
    min_documents: int = 2,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from text alone.

    Log-count ratios use all labelled documents and are 0 for features with a document frequency below
    ``min_documents``. The SVM is fitted on a deterministic sample of at most ``max_documents`` documents and
    ``max_entries`` feature entries in total. Examples are scaled by leave-one-out ratios to mimic unseen text, and
    scores are calibrated by cross-validation. Null, conflicting and unmatched labels are ignored; if no labels
    remain, every score is 0.5.
    """
    valid_labels = store_step(verdicts(labels), "verdicts")
    counts = _class_counts(docs, valid_labels)
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    sample = _sample_features(docs, valid_labels, max_documents, max_entries)
    good = sample["good"].to_numpy().astype(bool)

    def build_example(feature_ids: np.ndarray, is_good: bool) -> Example:
        values = _log_count_ratios(
            counts[:, feature_ids] - [[not is_good], [is_good]],
            class_totals,
            min_documents,
        )
        return feature_ids, values / (np.linalg.norm(values) or np.float32(1))

    examples = [
        build_example(feature_ids.values.to_numpy(), is_good)
        for feature_ids, is_good in zip(sample["features"], good)
    ]
    signs = np.where(good, 1, -1)
    fold_ids = np.arange(len(good)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(good))
    for fold in range(_CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(fold_ids != fold)
        weights, intercept = dual_coordinate_descent(
            [examples[index] for index in train_idx], signs[train_idx], cost
        )
        held_out = examples[fold::_CALIBRATION_FOLDS]
        margins[fold_ids == fold] = [
            weights[feature_ids] @ values + intercept
            for feature_ids, values in held_out
        ]
    weights, intercept = dual_coordinate_descent(examples, signs, cost)
    slope, offset = _calibrate(margins, good).tolist()
    return QualityModel(
        _log_count_ratios(counts, class_totals, min_documents),
        slope * weights,
        slope * intercept + offset,
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is of good quality, for each row.

    Null or blank texts have no features and are scored by the intercept alone. Identical texts get the same score
    regardless of id, and other columns are ignored. The broadcast model has a fixed size of 8 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.score(batch["text"]),
                }
            )

    return map_batches(
        select_id_and_text(repartition_if_small(docs)),
        score_batches,
        "doc_id long, score double",
    )
