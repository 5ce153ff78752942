"""Logistic regression on sparse term-presence features and a few dense numeric features."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.batches import logistic

TERM_SLOTS = 2**22

# Critical value of the G-test at p = 0.001.
_MIN_ASSOCIATION = 10.83
# In a large sample, every common word is significant if one class has slightly longer texts. So a term's rate
# in the positive class must also exceed its rate in the negative class by this factor.
_MIN_RATE_RATIO = 2
_PENALTY = 0.1


class TermSets(NamedTuple):
    """A binary document-term matrix in coordinate (COO) format, with one entry per (row, term slot) pair."""

    rows: np.ndarray
    slots: np.ndarray


class LinearModel(NamedTuple):
    """Weights for the selected term `slots` and for the dense features."""

    slots: np.ndarray
    term_weights: np.ndarray
    number_weights: np.ndarray

    def probabilities(self, terms: TermSets, dense_features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1."""
        rows, columns = _restrict_to_slots(terms, self.slots)
        term_scores = np.bincount(rows, self.term_weights[columns], len(dense_features))
        return logistic(term_scores + _dot(dense_features, self.number_weights))


def fit_logistic(
    terms: TermSets,
    dense_features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> LinearModel:
    """Fit the boolean `labels` of the `train_mask` rows with an L2 penalty, selecting terms associated with label 1."""
    slots = _select_feature_slots(terms, train_mask & labels, train_mask & ~labels)
    rows, columns = _restrict_to_slots(terms, slots)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, weights[columns], len(dense_features)) + _dot(
            dense_features, weights[len(slots) :]
        )
        errors = (logistic(log_odds) - labels) * train_mask
        gradient = np.concatenate(
            [
                np.bincount(columns, errors[rows], len(slots)),
                _dot(dense_features.T, errors),
            ]
        )
        log_loss = _dot(np.logaddexp(0, log_odds) - labels * log_odds, train_mask)
        return (
            log_loss + _PENALTY * weights @ weights / 2,
            gradient + _PENALTY * weights,
        )

    return LinearModel(
        slots,
        *np.split(
            _minimise(compute_loss_and_gradient, len(slots) + dense_features.shape[1]),
            [len(slots)],
        ),
    )


def _dot(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a single-threaded dot product. At this size, BLAS threading overhead far exceeds the computation."""
    return np.einsum("...i,i", rows, vector)


def _select_feature_slots(
    terms: TermSets, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return the slots that are much more frequent in positive rows and are significant under a G-test."""
    slots, positives = np.unique(
        terms.slots[is_positive[terms.rows]], return_counts=True
    )
    negatives = np.bincount(terms.slots[is_negative[terms.rows]], minlength=TERM_SLOTS)[
        slots
    ]
    observed = np.array(
        [
            [positives, negatives],
            [is_positive.sum() - positives, is_negative.sum() - negatives],
        ],
        float,
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    g_statistic = 2 * (
        observed
        * np.log(
            np.divide(observed, expected, np.ones_like(observed), where=observed > 0)
        )
    ).sum(axis=(0, 1))
    exceeds_rate_ratio = (
        positives * is_negative.sum() > _MIN_RATE_RATIO * negatives * is_positive.sum()
    )
    return slots[exceeds_rate_ratio & (g_statistic >= _MIN_ASSOCIATION)]


def _restrict_to_slots(
    terms: TermSets, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter entries to `slots` (sorted ascending), and return their row indices and their indices into `slots`."""
    is_selected = np.zeros(TERM_SLOTS, bool)
    is_selected[slots] = True
    entries = np.flatnonzero(is_selected[terms.slots])
    return terms.rows[entries].astype(np.intp), np.searchsorted(
        slots, terms.slots[entries]
    )


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimise a strongly convex function using L-BFGS with a backtracking line search."""
    params = np.zeros(n_params)
    history = deque(maxlen=20)
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction * np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
