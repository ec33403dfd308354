"""NumPy logistic regression on hashed character n-grams of URL hosts and paths."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.arrays import texts_to_buffers, ranges, mix64, add_affixes

NUM_BUCKETS = 2**18
SEED = 2**32
NGRAM_LENGTHS = (3, 4, 5)
# Ordered strongest first, so that each fit can warm-start from the previous one.
L2_PENALTIES = (1e-2, 1e-3, 1e-4, 1e-5)

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


class NgramFeatures(NamedTuple):
    """Sparse binary matrix of ``count`` URLs by hash bucket. Bucket 0 is always set; its weight is the intercept."""

    rows: np.ndarray
    buckets: np.ndarray
    count: int

    @classmethod
    def of(cls, hosts: pa.Array, paths: pa.Array) -> NgramFeatures:
        """Extract hashed n-grams from hosts and paths after adding start and end markers.

        Hosts and paths share one hash space because they use the same vocabulary.
        """
        flat_indices = [np.arange(len(hosts)) * NUM_BUCKETS]
        for texts in (hosts, paths):
            padded = add_affixes(texts, "^", "$")
            codepoints = np.frombuffer(
                texts_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"),
                "<u4",
            )
            lengths = pc.utf8_length(padded).to_numpy()
            rows = np.repeat(np.arange(len(texts)), lengths)
            remaining = np.repeat(lengths, lengths) - ranges(0, lengths)
            hashes = np.full(len(codepoints), SEED, np.uint64)
            for length in range(1, max(NGRAM_LENGTHS) + 1):
                hashes = mix64(hashes + np.roll(codepoints, 1 - length))
                if length in NGRAM_LENGTHS:
                    flat_indices.append(
                        (rows * NUM_BUCKETS + (hashes % NUM_BUCKETS).astype(np.int64))[
                            remaining >= length
                        ]
                    )
        return cls(
            *np.divmod(
                np.unique(np.concatenate(flat_indices), return_counts=True)[0],
                NUM_BUCKETS,
            ),
            len(hosts),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets], self.count)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_with_cross_validation(
    features: NgramFeatures, labels: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Select the L2 penalty with the lowest held-out log loss, refit on all rows, and return weights and penalty."""
    active_buckets, columns = np.unique(features.buckets, return_inverse=True)
    features = features._replace(buckets=columns)
    cv_losses = np.zeros(len(L2_PENALTIES))
    for fold in np.unique(folds):
        weights = np.zeros(len(active_buckets))
        for i, penalty in enumerate(L2_PENALTIES):
            weights = _fit_weights(features, labels, folds != fold, penalty, weights)
            cv_losses[i] += _log_loss(features.logits(weights), labels)[
                folds == fold
            ].sum()
    penalty = L2_PENALTIES[cv_losses.argmin()]
    weights = np.zeros(NUM_BUCKETS, np.float32)
    weights[active_buckets] = _fit_weights(
        features,
        labels,
        np.ones(len(labels), bool),
        penalty,
        np.zeros(len(active_buckets)),
    )
    return weights, penalty


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - labels * logits


def _fit_weights(
    features: NgramFeatures,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    sample_weights = train_mask / max(train_mask.sum(), 1)

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.logits(weights)
        grad = np.bincount(
            features.buckets,
            (sample_weights * (sigmoid(logits) - labels))[features.rows],
            len(weights),
        )
        return (
            sample_weights @ _log_loss(logits, labels)
            + penalty * _dot(weights, weights) / 2,
            grad + penalty * weights,
        )

    return _minimize_lbfgs(loss_and_grad, initial_weights)


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS (Nocedal, 1980) and a step-halving backtracking line search."""
    (loss, grad), history = loss_and_grad(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(grad).max() < _TOLERANCE:
            break
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(_dot(delta_x, step) / _dot(delta_x, delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            step *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - _dot(delta_grad, step) / _dot(delta_x, delta_grad)
            ) * delta_x
        while (trial := loss_and_grad(x + step))[0] > loss:
            step /= 2
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would compete with the executor's other tasks."""
    return np.einsum("i,i", left, right)
