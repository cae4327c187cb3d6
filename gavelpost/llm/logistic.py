"""Logistic fits on small, bounded tables. Targets may be probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh

_TOLERANCE = 1e-6


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """The probability that log odds stand for."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def probability(margin: Column) -> Column:
    """``sigmoid`` as a column."""
    return 0.5 + 0.5 * tanh(0.5 * margin)


def fit_ridge(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Coefficients that minimise the weighted log loss plus ``penalty * coefficient ** 2 / 2``.

    Newton steps, halved whenever one would raise the loss.
    """

    def loss(coefficients: np.ndarray) -> float:
        margin = design @ coefficients
        misfit = weights @ (np.logaddexp(0, margin) - targets * margin)
        return misfit + penalty @ coefficients**2 / 2

    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + penalty * coefficients
        curvature = (design.T * (weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(curvature + np.diag(penalty), gradient)
        while (
            loss(coefficients - step) > loss(coefficients)
            and abs(step).max() > _TOLERANCE
        ):
            step /= 2
        coefficients -= step
        if abs(step).max() <= _TOLERANCE:
            break
    return coefficients


def fit_lasso(
    design: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """The intercept and the sparse weights for mean log loss plus ``penalty * abs(weight)``.

    Coordinate descent with soft thresholds, on one quadratic approximation after another. Half an
    example of each class is added, so the intercept is finite even with one class or no rows.
    """
    rows, columns = design.shape
    table = np.zeros((columns + 1, rows + 1), np.float32)
    table[0], table[1:, :rows] = 1, design.T
    targets = np.append(targets, 0.5)
    threshold = np.append(0, np.full(columns, penalty * rows))

    def loss(weights: np.ndarray) -> float:
        margin = weights @ table
        return (np.logaddexp(0, margin) - targets * margin).sum() + threshold @ abs(
            weights
        )

    weights = np.zeros(columns + 1)
    for _ in range(100):
        predicted = sigmoid(weights @ table)
        spread = np.maximum(predicted * (1 - predicted), 1e-6).astype(np.float32)
        curvature = ((table * spread) @ table.T).astype(float)
        aim = _coordinate_descent(
            weights, table @ (predicted - targets), curvature, threshold
        )
        before = loss(weights)
        while (gain := before - loss(aim)) < 0 and abs(
            aim - weights
        ).max() > _TOLERANCE:
            aim = (aim + weights) / 2
        weights = aim
        if gain <= _TOLERANCE * before:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    start: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
    threshold: np.ndarray,
) -> np.ndarray:
    weights = start.copy()
    for _ in range(200):
        before = weights.copy()
        for j in np.flatnonzero(curvature.diagonal()):
            pull = curvature[j, j] * weights[j] - gradient[j]
            new = np.sign(pull) * max(abs(pull) - threshold[j], 0) / curvature[j, j]
            gradient = gradient + curvature[j] * (new - weights[j])
            weights[j] = new
        if abs(weights - before).max() <= _TOLERANCE:
            break
    return weights
