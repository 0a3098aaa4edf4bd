"""Logistic regression on a few features, for turning raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: float = 1e-2) -> np.ndarray:
    """Coefficients for the columns of ``features`` and a last one for the constant, by Newton's method."""
    x = np.column_stack([features, np.ones(len(labels))])
    theta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + prior * np.eye(len(theta))
        step = np.linalg.solve(slope, x.T @ (p - labels) + prior * theta)
        theta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return theta
