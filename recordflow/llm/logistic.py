"""Ridge logistic regression on a bounded number of examples. Labels may be probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_dense(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept for a few numeric features, using Newton's method on their standardized values."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        predictions = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * predictions * (1 - predictions)
        ) @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - predictions) - ridge * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1] / std, float(weights[-1] - weights[:-1] / std @ mean)


def fit_indicators(
    feature_indices: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    ridge: float = 0.3,
) -> np.ndarray:
    """Fit weights for `num_features` binary features. Each row of `feature_indices` lists an example's active features.

    Uses Nesterov acceleration with a diagonal bound on the Hessian, so rare features converge as fast as common ones.
    """
    flat_indices = feature_indices.ravel()
    active_per_row = feature_indices.shape[1]
    hessian_bound = (
        active_per_row / 4 * np.bincount(flat_indices, minlength=num_features) + ridge
    )
    weights = lookahead = np.zeros(num_features)
    for step in range(200):
        residuals = labels - sigmoid(lookahead[feature_indices].sum(axis=1))
        new_weights = (
            lookahead
            + (
                np.bincount(
                    flat_indices, np.repeat(residuals, active_per_row), num_features
                )
                - ridge * lookahead
            )
            / hessian_bound
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
