"""Brute-force reference implementations for checking the library on small in-memory data."""

from fractions import Fraction

import numpy as np


def svm_objective(
    features: np.ndarray, y: np.ndarray, penalty: np.ndarray, weights: np.ndarray
) -> float:
    """Return mean hinge loss plus L2 regularization. The last weight is the unpenalized intercept."""
    scores = features @ weights[:-1] + weights[-1]
    return np.maximum(0, 1 - y * scores).mean() + penalty @ weights[:-1] ** 2 / 2


def svm_minimum(features: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> float:
    """Return a lower bound on the minimum of `svm_objective` by solving the dual with SMO."""
    scaled = features[:, penalty > 0] / np.sqrt(penalty[penalty > 0])
    kernel = scaled @ scaled.T
    lower = np.minimum(y, 0) / len(y)
    upper = np.maximum(y, 0) / len(y)
    dual, gradient = np.zeros(len(y)), y.astype(float)
    while True:
        up_gradient = np.where(dual < upper - 1e-12, gradient, -np.inf)
        down_gradient = np.where(dual > lower + 1e-12, gradient, np.inf)
        i = up_gradient.argmax()
        j = down_gradient.argmin()
        if (kkt_violation := up_gradient[i] - down_gradient[j]) < 1e-3:
            return dual @ y - dual @ kernel @ dual / 2
        curvature = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j]
        step = min(
            kkt_violation / max(curvature, 1e-12),
            upper[i] - dual[i],
            dual[j] - lower[j],
        )
        dual[i] += step
        dual[j] -= step
        gradient -= step * (kernel[i] - kernel[j])


def isotonic_fit(n_rows: list[int], n_long: list[int]) -> list[Fraction]:
    """Return the isotonic fit at each ordered point, using the max-min formula over all intervals."""

    def long_stay_rate(start: int, end: int) -> Fraction:
        return Fraction(sum(n_long[start : end + 1]), sum(n_rows[start : end + 1]))

    return [
        max(
            min(long_stay_rate(start, end) for end in range(i, len(n_rows)))
            for start in range(i + 1)
        )
        for i in range(len(n_rows))
    ]


def macro_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    """Return the macro-averaged F1 score over the four stay ranges."""
    scores = []
    for k in (1, 2, 3, 4):
        denominator = (labels == k).sum() + (predictions == k).sum()
        scores.append(
            2 * ((labels == k) & (predictions == k)).sum() / max(denominator, 1)
        )
    return float(np.mean(scores))
