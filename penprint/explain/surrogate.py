"""Local surrogate model: a weighted ridge regression that approximates a model around one text."""

from typing import NamedTuple

import numpy as np

RIDGE_PENALTY = 0.001
TOLERANCE = 1e-9


class Surrogate(NamedTuple):
    """Indices and coefficients of the selected features. r2 is None for a constant response."""

    chosen: list[int]
    coefficients: np.ndarray
    intercept: float
    r2: float | None


def _forward_select(
    masks: np.ndarray, y_centred: np.ndarray, weights: np.ndarray, n: int
) -> list[int]:
    """Greedily select `n` features, each time adding the one that reduces the penalised loss most.

    The sweep operator updates the remaining features' variances and covariances with the response.
    This scans the masks once per step, whereas refitting would scan them once per step and candidate.
    """

    def masked_sum(values: np.ndarray) -> np.ndarray:
        return np.einsum("v,vf->f", values, masks)

    means = masked_sum(weights)
    variances = means * (1 - means) + RIDGE_PENALTY
    covariances = masked_sum(weights * y_centred)
    selected, sweeps = [], []
    for _ in range(n):
        gains = covariances**2 / np.maximum(variances, RIDGE_PENALTY)
        gains[selected] = -1
        best = int(gains.argmax())
        cov_with_best = masked_sum(weights * (masks[:, best] - means[best]))
        std = np.sqrt(variances[best])
        sweep = (cov_with_best - sum(prev * prev[best] for prev in sweeps)) / std
        variances -= sweep**2
        covariances -= sweep * covariances[best] / std
        selected.append(best)
        sweeps.append(sweep)
    return selected


def fit_surrogate(
    masks: np.ndarray, response: np.ndarray, weights: np.ndarray, n_features: int
) -> Surrogate:
    """Fit a weighted ridge regression of `response` on the presence of the top `n_features` features."""
    weights = weights / weights.sum()
    y_mean = weights @ response
    selected = list(range(min(n_features, masks.shape[1])))
    if np.ptp(response) <= TOLERANCE:
        return Surrogate(selected, np.zeros(len(selected)), y_mean, None)

    y_centred = response - y_mean
    if masks.shape[1] > n_features:
        selected = _forward_select(masks, y_centred, weights, n_features)
    x_means = weights @ masks[:, selected]
    x_centred = masks[:, selected] - x_means
    gram = (x_centred.T * weights) @ x_centred + RIDGE_PENALTY * np.eye(len(selected))
    coefficients = np.linalg.solve(gram, x_centred.T @ (weights * y_centred))
    r2 = 1 - weights @ (y_centred - x_centred @ coefficients) ** 2 / (
        weights @ y_centred**2
    )
    thresholded = np.where(np.abs(coefficients) < TOLERANCE, 0.0, coefficients)
    return Surrogate(selected, thresholded, y_mean - x_means @ coefficients, r2)
