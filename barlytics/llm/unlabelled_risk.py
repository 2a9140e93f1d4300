"""Positive-unlabelled (PU) learning of a linear classifier from aggregated statistics.

With class prior ``p``, the fraction of unlabelled examples that are positive, the loss on negatives
is estimated as the loss of classifying all unlabelled examples as negative, minus ``p`` times the
same loss on the positives. The fit minimises this unbiased risk, clamped at zero as in Kiryo et
al., "Positive-unlabeled learning with non-negative risk estimator" (2017). ``p`` comes from the
best-bin estimator of Garg et al., "Mixture proportion estimation and PU learning" (2021).

Each step needs a full pass over the data, so the fit uses a few second-order steps. The sums are
integers, so the model is bit-for-bit identical however the examples are partitioned or ordered.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from barlytics.llm.learning import sigmoid

# Features in [0, 1] are quantized to integers from 0 to this value.
FEATURE_SCALE = 1 << 12

RANKING_STEPS = 3
RISK_STEPS = 8

_SCORE_SCALE = 1 << 19
_WEIGHT_SCALE = 1 << 16
# Small enough that a chunk's sums of products are exact in a double.
_ROWS_PER_CHUNK = 1 << 11
_HISTOGRAM_BINS = 200
_SUFFICIENT_POSITIVES = 20_000


@dataclass(frozen=True)
class Moments:
    """Statistics of feature vectors ``x`` (with a trailing constant 1) and their scores ``s``.

    Attributes:
        scored: Mean of ``s * x``.
        curvature: Mean of ``s * (1 - s)`` times the outer product of ``x``.
        histogram: Number of examples in each score bin.
    """

    scored: np.ndarray
    curvature: np.ndarray
    histogram: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> Moments:
        """Build from the output of :func:`sum_moments`, summed over any number of batches."""
        histogram, products = np.split(sums.astype(float), [_HISTOGRAM_BINS + 1])
        matrix = products.reshape(-1, math.isqrt(len(products)))
        matrix = matrix / (max(histogram.sum(), 1) * _SCORE_SCALE * FEATURE_SCALE)
        return cls(matrix[0], matrix[1:] / FEATURE_SCALE, histogram)

    @property
    def mean_score(self) -> float:
        """The sigmoid loss of classifying all examples as negative."""
        return self.scored[-1]

    @property
    def slope(self) -> np.ndarray:
        """The gradient of :attr:`mean_score` with respect to the weights."""
        return self.curvature[-1]


def predict_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score each row. ``weights`` holds one weight per feature, followed by the intercept."""
    quantized = np.rint(weights * _WEIGHT_SCALE)
    return sigmoid(
        (features @ quantized[:-1] / FEATURE_SCALE + quantized[-1]) / _WEIGHT_SCALE
    )


def sum_moments(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the flattened integer sums for :class:`Moments`. They fit int64 for 4 million rows."""
    sums = np.zeros(_HISTOGRAM_BINS + 1 + len(weights) * (len(weights) + 1), np.int64)
    for start in range(0, len(features), _ROWS_PER_CHUNK):
        chunk = features[start : start + _ROWS_PER_CHUNK].astype(float)
        scores = predict_scores(chunk, weights)
        design_matrix = np.column_stack([chunk, np.full(len(chunk), FEATURE_SCALE)])
        int_scores, int_slopes = np.rint(
            np.array([scores, scores * (1 - scores)]) * _SCORE_SCALE
        )
        histogram = np.bincount(
            (scores * _HISTOGRAM_BINS).astype(int), minlength=_HISTOGRAM_BINS + 1
        )
        chunk_sums = (
            histogram,
            int_scores @ design_matrix,
            (design_matrix.T * int_slopes) @ design_matrix,
        )
        sums += np.concatenate(chunk_sums, axis=None).astype(np.int64)
    return sums


def fit(
    positives: np.ndarray,
    sum_unlabelled: Callable[[np.ndarray], np.ndarray],
    baseline_weights: np.ndarray,
    weight_decay: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the classifier and return its weights and the estimated class prior.

    ``sum_unlabelled(weights)`` runs :func:`sum_moments` over all unlabelled examples. Weights are
    regularized towards ``baseline_weights``, with per-feature strength ``weight_decay``.
    """
    positive_mean = np.append(positives.mean(axis=0) / FEATURE_SCALE, 1)
    initial_weights = np.append(
        baseline_weights, -baseline_weights @ positive_mean[:-1]
    )
    penalty = np.diag(np.append(weight_decay, 1e-6))

    def compute_moments(weights: np.ndarray) -> tuple[Moments, Moments]:
        sums = sum_moments(positives, weights), sum_unlabelled(weights)
        return Moments.from_sums(sums[0]), Moments.from_sums(sums[1])

    def newton_step(
        gradient: np.ndarray, curvature: np.ndarray, regularizer: np.ndarray
    ) -> np.ndarray:
        return np.linalg.solve(
            curvature + regularizer,
            gradient + regularizer @ (weights - initial_weights),
        )

    # Positive-vs-unlabelled logistic regression ranks the examples without a class prior. Regularize
    # more when there are few positives, since overfitting to them would bias the prior downwards.
    weights = initial_weights
    positive, unlabelled = compute_moments(weights)
    penalty_scale = 1 + _SUFFICIENT_POSITIVES / len(positives)
    for _ in range(RANKING_STEPS):
        gradient = unlabelled.scored + positive.scored - positive_mean
        weights = weights - newton_step(
            gradient, unlabelled.curvature + positive.curvature, penalty_scale * penalty
        )
        positive, unlabelled = compute_moments(weights)

    prior = estimate_class_prior(unlabelled.histogram, positive.histogram)
    for iteration in range(RISK_STEPS):
        if iteration:
            positive, unlabelled = compute_moments(weights)
        weights = weights - newton_step(
            risk_gradient(positive, unlabelled, prior), unlabelled.curvature, penalty
        )
    return weights, prior


def risk_gradient(positive: Moments, unlabelled: Moments, prior: float) -> np.ndarray:
    """Return the gradient of the non-negative risk under the sigmoid loss.

    A negative estimate of the loss on negatives can only come from overfitting and is clamped to 0.
    """
    if unlabelled.mean_score < prior * positive.mean_score:
        return -prior * positive.slope
    return unlabelled.slope - 2 * prior * positive.slope


def estimate_class_prior(
    unlabelled_hist: np.ndarray, positive_hist: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled examples that are positive, from score histograms.

    At high scores all examples are positive, so the prior is the ratio of the two upper tails.
    """
    unlabelled_tail, positive_tail = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in (unlabelled_hist, positive_hist)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * bins.sum()))
        for bins in (unlabelled_hist, positive_hist)
    )
    valid_bins = np.flatnonzero(positive_tail)
    best_bin = valid_bins[
        np.argmin(
            (unlabelled_tail[valid_bins] + error_bound) / positive_tail[valid_bins]
        )
    ]
    return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))
