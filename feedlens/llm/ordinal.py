"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse design matrix.

Each example's score is compared with increasing thresholds: the probability that its grade exceeds
``k`` is ``sigmoid(score - thresholds[k])``. All grades therefore share the same weights.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
# Rprop's initial step size, its bounds, and its factors when the gradient keeps or flips its sign.
_FIRST_STEP = 0.1
_STEP_RANGE = (1e-8, 1.0)
_GROWTH = 1.2
_SHRINKAGE = 0.5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    design: SparseMatrix, grades: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood. Every grade from 0 to the max must occur.

    Example ``i`` is weighted by ``sample_weights[i]``. Feature weights are non-negative and subject
    to an L1 ``penalty``, which keeps most of them at zero. Thresholds are parameterized as a first
    value plus positive increments, so that they stay ordered.
    """
    n_weights = design.shape[1]
    n_thresholds = grades.max(initial=0)
    is_increment = np.arange(n_thresholds) > 0
    parameters = np.r_[np.zeros(n_weights), is_increment]
    lower_bounds = np.r_[np.zeros(n_weights), np.where(is_increment, 1e-6, -np.inf)]

    def compute_gradient() -> np.ndarray:
        thresholds = np.r_[-np.inf, np.cumsum(parameters[n_weights:]), np.inf]
        scores = design.times(parameters[:n_weights])
        cdf_lower = _sigmoid(thresholds[grades] - scores)
        cdf_upper = _sigmoid(thresholds[grades + 1] - scores)
        scale = sample_weights / np.maximum(cdf_upper - cdf_lower, 1e-12)
        lower_term = scale * cdf_lower * (1 - cdf_lower)
        upper_term = scale * cdf_upper * (1 - cdf_upper)
        threshold_grad = (
            np.bincount(grades, lower_term)[1:] - np.bincount(grades, upper_term)[:-1]
        )
        weight_grad = design.transposed_times(upper_term - lower_term) + penalty
        return np.r_[weight_grad, np.cumsum(threshold_grad[::-1])[::-1]]

    step_sizes = np.full(len(parameters), _FIRST_STEP)
    prev_sign = np.zeros(len(parameters))
    for _ in range(_NUM_ITERATIONS if n_thresholds else 0):
        grad_sign = np.sign(compute_gradient())
        grad_sign[(parameters <= lower_bounds) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_factors = np.select(
            [sign_product > 0, sign_product < 0], [_GROWTH, _SHRINKAGE], 1.0
        )
        step_sizes = np.clip(step_sizes * step_factors, *_STEP_RANGE)
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters = np.maximum(parameters - prev_sign * step_sizes, lower_bounds)
    return parameters[:n_weights], np.cumsum(parameters[n_weights:])
