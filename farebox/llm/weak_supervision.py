"""Weak supervision: learn from noisy labeler votes without ground-truth labels.

Both models are fitted to *cells*: the distinct combinations of votes and features, weighted by span count.
These are sufficient statistics, so the result equals a fit on all spans, and the number of cells is bounded by
the labelers rather than by the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior pseudo-counts: each labeler starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16.0, 20.0
# Labelers are assumed to be better than chance, which also makes the two classes identifiable.
_RELIABILITY_RANGE = (0.55, 0.99)
_RIDGE = 0.01
_MAX_STEPS = 500
_TOLERANCE = 1e-8


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, ignoring abstentions, by expectation-maximization (Dawid and Skene, 1979).

    ``votes`` has one row per cell and one column per labeler, holding 1, -1 or 0 (abstain). Accuracy can only be
    inferred from agreement, so cells with a single vote are excluded; they would only slow convergence.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        positive_probs = compute_soft_labels(votes, reliabilities)
        correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        prev_reliabilities = reliabilities
        reliabilities = np.clip(
            (correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each cell is positive, given its votes and a uniform class prior."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression to soft labels using Newton's method. Empty input yields all-zero weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _RIDGE * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
