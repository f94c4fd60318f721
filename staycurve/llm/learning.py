"""Numerical utilities shared by the text classifiers."""

from collections.abc import Iterator

import numpy as np

from staycurve.functions.arrays import chunks


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def mini_batches(
    n_rows: int, size: int, min_steps: int, min_epochs: int
) -> Iterator[np.ndarray]:
    """Yield mini-batch row indices over full epochs, reshuffling deterministically each epoch."""
    rng = np.random.default_rng(0)
    steps = 0
    epochs = 0
    while n_rows and (steps < min_steps or epochs < min_epochs):
        order = rng.permutation(n_rows)
        epochs = epochs + 1
        for chunk in chunks(n_rows, size):
            steps += 1
            yield order[chunk]


def platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a calibration slope per column of ``log_odds``, plus an intercept (Platt, 1999).

    A weak prior regularises the slopes towards 1 and the intercept towards 0, so small or
    single-class samples have little effect.
    """
    design = np.column_stack([log_odds, np.ones(len(labels))])
    prior = np.append(np.ones(design.shape[1] - 1), 0)
    coefficients = prior.copy()
    for _ in range(100):
        scores = sigmoid(design @ coefficients)
        hessian = design.T * (scores * (1 - scores)) @ design + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - scores) + prior - coefficients
        )
        coefficients += step / max(4 * np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates one parameter array in place."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self._values = values
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / scale
