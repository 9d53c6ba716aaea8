"""A linear-chain conditional random field (CRF) with binary labels.

A label sequence scores ``features @ weights`` for each positive item, minus ``switch_cost`` for each label change.
"""

from dataclasses import dataclass

import numpy as np

from fieldtally.llm.arrays import places, run_lengths, run_starts

_MAX_STEPS = 500
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    weights: tuple[float, ...]
    switch_cost: float

    def viterbi(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each run of equal ``sequence_ids``. Ties resolve to False."""
        is_start = run_starts(sequence_ids).tolist()
        backpointers, neg_score, pos_score = [], 0.0, 0.0
        for emission, is_first in zip((features @ self.weights).tolist(), is_start):
            cost = 0.0 if is_first else self.switch_cost
            backpointers.append(
                (pos_score - cost > neg_score, pos_score > neg_score - cost)
            )
            if is_first:
                neg_score = pos_score = 0.0
            neg_score, pos_score = (
                max(neg_score, pos_score - cost),
                max(pos_score, neg_score - cost) + emission,
            )
        labels = [pos_score > neg_score]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return np.array(labels[-2::-1], bool)[: len(is_start)]

    def refit(
        self, features: np.ndarray, sequence_ids: np.ndarray, labels: np.ndarray
    ) -> "ChainCrf":
        """Fit the MAP model to labelled sequences with BFGS, using a unit Gaussian prior centred on this model."""
        prior = np.append(self.weights, self.switch_cost)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = negative_log_likelihood(
                params, features, sequence_ids, labels
            )
            return (
                loss + (params - prior) @ (params - prior) / 2,
                gradient + params - prior,
            )

        params, identity = prior, np.eye(len(prior))
        (loss, gradient), inv_hessian = objective(params), identity
        for _ in range(_MAX_STEPS):
            step = -inv_hessian @ gradient
            if -gradient @ step < _TOLERANCE:
                return ChainCrf(tuple(params[:-1].tolist()), float(params[-1]))
            step /= max(1.0, np.abs(step).max())
            while (trial := objective(params + step))[
                0
            ] > loss + 1e-4 * gradient @ step:
                step /= 2
            gradient_delta = trial[1] - gradient
            projection = identity - np.outer(step, gradient_delta) / (
                step @ gradient_delta
            )
            inv_hessian = projection @ inv_hessian @ projection.T + np.outer(
                step, step
            ) / (step @ gradient_delta)
            params, (loss, gradient) = params + step, trial
        raise ArithmeticError("the line model did not converge")


def negative_log_likelihood(
    params: np.ndarray,
    features: np.ndarray,
    sequence_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``params`` (weights, then switch cost), using forward-backward on log odds."""
    emissions = features @ params[:-1]
    cost = params[-1]
    positions = places(run_lengths(sequence_ids))
    indices_by_step = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]
    non_first = np.flatnonzero(positions)

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -cost) - np.logaddexp(log_odds - cost, 0)

    forward = emissions.copy()
    backward = np.zeros(len(emissions))
    for indices in indices_by_step:
        forward[indices] += compute_message(forward[indices - 1])
    for indices in reversed(indices_by_step):
        backward[indices - 1] = compute_message(emissions[indices] + backward[indices])
    left = forward[non_first - 1]
    right = (emissions + backward)[non_first]
    log_partition = (
        np.logaddexp(left - cost, 0).sum()
        + np.logaddexp(np.delete(forward, non_first - 1), 0).sum()
    )
    switches = np.count_nonzero(labels[non_first] != labels[non_first - 1])
    expected_switches = sigmoid(
        np.logaddexp(left, right) - cost - np.logaddexp(left + right, 0)
    ).sum()
    gradient = np.append(
        (sigmoid(forward + backward) - labels) @ features, switches - expected_switches
    )
    return log_partition - emissions @ labels + cost * switches, gradient


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
