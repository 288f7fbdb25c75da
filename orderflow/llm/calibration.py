"""Turning raw model scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_curve(scores: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one variable, by Newton's method with a small penalty."""
    x = np.stack([scores, np.ones(len(scores))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(beta @ x)))
        gradient = x @ (weight * (positive - p)) - 1e-2 * beta
        hessian = (x * (weight * p * (1 - p))) @ x.T + 1e-2 * np.eye(2)
        beta += np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])
