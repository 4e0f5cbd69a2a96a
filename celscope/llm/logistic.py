"""Logistic regression on a bounded sample of sparse rows."""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 120
_FIRST_STEP, _LONGEST_STEP = 0.05, 1.0
_SPEED_UP, _SLOW_DOWN = 1.2, 0.5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
    floor: float | np.ndarray = -np.inf,
    with_bias: bool = True,
) -> tuple[np.ndarray, float]:
    """Return the weights, bounded below by ``floor``, and the bias that minimise the regularised total log loss.

    Targets are probabilities, and rows with a NaN target are ignored. Resilient backpropagation (Rprop; Igel and
    Huesken, 2000) adapts the step size per weight, so rare features are learned as fast as common ones.
    """
    is_labelled = ~np.isnan(targets)
    weights = np.zeros(features.shape[1] + 1)
    weights[-1] = with_bias * np.log(
        (targets[is_labelled].sum() + 0.5) / ((1 - targets[is_labelled]).sum() + 1)
    )
    step_sizes = np.full_like(weights, _FIRST_STEP)
    prev_sign = np.zeros_like(weights)
    for _ in range(_NUM_ITERATIONS):
        errors = np.where(
            is_labelled, sigmoid(features.times(weights) + weights[-1]) - targets, 0
        )
        penalty_grad = l1 * np.where(weights[:-1] < 0, -1, 1) + l2 * weights[:-1]
        grad_sign = np.sign(
            np.append(
                features.transposed_times(errors) + penalty_grad,
                with_bias * errors.sum(),
            )
        )
        sign_flipped = grad_sign * prev_sign < 0
        same_sign = grad_sign * prev_sign > 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_flipped, same_sign], [_SLOW_DOWN, _SPEED_UP], 1),
            _LONGEST_STEP,
        )
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        weights -= prev_sign * step_sizes
        is_clipped = np.append(weights[:-1] < floor, False)
        weights[:-1] = np.maximum(weights[:-1], floor)
        prev_sign[is_clipped] = 0
    return weights[:-1], float(weights[-1])
