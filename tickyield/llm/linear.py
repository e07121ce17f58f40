"""Linear classifiers on sparse features: fitted on a bounded sample, applied in tasks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_STEPS = 300
_STEP_SIZE = 0.1
_MOMENTUM = 0.9
_MEMORY = 0.999


class SparseMatrix(NamedTuple):
    """A matrix of ``n_rows`` as the ``row``, ``column`` and ``value`` of its entries. Repeated entries add up."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class LinearModel(NamedTuple):
    """A weight per column and a bias, which together give log odds."""

    weights: np.ndarray
    bias: float

    def margins(self, rows: SparseMatrix) -> np.ndarray:
        """The log odds of each row."""
        return self.bias + np.bincount(
            rows.row, self.weights[rows.column] * rows.value, rows.n_rows
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Probabilities from log odds, without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def minimize_with_adam(
    rows: SparseMatrix,
    start: LinearModel,
    slopes: Callable[[np.ndarray], np.ndarray],
    penalty: float,
    min_weight: float = -np.inf,
) -> LinearModel:
    """Minimise a risk plus an L2 ``penalty`` by full-batch Adam. ``slopes`` gives the risk's slope per margin."""
    values = np.append(start.weights, start.bias)
    mean = np.zeros_like(values)
    square = np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        by_row = slopes(LinearModel(values[:-1], values[-1]).margins(rows))
        by_weight = np.bincount(
            rows.column, by_row[rows.row] * rows.value, len(start.weights)
        )
        gradient = np.append(by_weight + penalty * values[:-1], by_row.sum())
        mean += (1 - _MOMENTUM) * (gradient - mean)
        square += (1 - _MEMORY) * (gradient**2 - square)
        values -= (
            _STEP_SIZE
            * mean
            / (1 - _MOMENTUM**step)
            / (np.sqrt(square / (1 - _MEMORY**step)) + 1e-8)
        )
        values[:-1] = np.maximum(values[:-1], min_weight)
    return LinearModel(values[:-1], float(values[-1]))
