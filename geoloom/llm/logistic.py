"""L2-regularised logistic regression on a small sparse matrix."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 40
_CONJUGATE_GRADIENT_STEPS = 60
_CELLS_PER_STEP = 1 << 16


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Sums are computed in chunks."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, ``A @ weights``."""
        return self._sums(self.rows, self.shape[0], weights, self.columns)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, ``A.T @ weights``."""
        return self._sums(self.columns, self.shape[1], weights, self.rows)

    def scaled(self, scales: np.ndarray) -> "SparseMatrix":
        """Return a copy with each column multiplied by its scale."""
        nonzero = (scales != 0)[self.columns]
        columns = self.columns[nonzero]
        values = self.values[nonzero]
        values *= scales.astype(values.dtype)[columns]
        return SparseMatrix(self.rows[nonzero], columns, values, self.shape)

    def with_columns(self, dense: np.ndarray) -> "SparseMatrix":
        """Return a copy with the columns of ``dense`` appended, keeping this matrix's dtypes."""
        rows, columns, values, (_, n_columns) = to_sparse(dense)
        array_pairs = zip(self, (rows, columns + self.shape[1], values))
        coo_arrays = (
            np.concatenate([left, right], dtype=left.dtype)
            for left, right in array_pairs
        )
        return SparseMatrix(*coo_arrays, (self.shape[0], self.shape[1] + n_columns))

    def _sums(
        self,
        groups: np.ndarray,
        group_count: int,
        weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros(group_count)
        for start in range(0, len(groups), _CELLS_PER_STEP):
            chunk = slice(start, start + _CELLS_PER_STEP)
            products = self.values[chunk] * weights.take(weight_indices[chunk])
            sums += np.bincount(groups[chunk], products, group_count)
        return sums


def to_sparse(dense: np.ndarray) -> SparseMatrix:
    """Convert a dense two-dimensional array to a sparse matrix."""
    indices = np.nonzero(dense)
    return SparseMatrix(*indices, dense[indices], dense.shape)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    matrix: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: np.ndarray | float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise the log loss of the ``train_mask`` rows plus ``penalty * (weights - prior)**2 / 2``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = matrix.times(weights)
        log_loss = train_mask @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + (penalty * (weights - prior) ** 2).sum() / 2

    weights = np.zeros(matrix.shape[1]) + prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matrix.times(weights))
        gradient = matrix.column_sums(train_mask * (probs - labels)) + penalty * (
            weights - prior
        )
        step = _newton_step(matrix, train_mask * probs * (1 - probs), penalty, gradient)
        current_loss = loss(weights)
        if gradient @ step <= 1e-7 * (1 + current_loss):
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _newton_step(
    matrix: SparseMatrix,
    curvature: np.ndarray,
    penalty: np.ndarray | float,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = gradient.copy()
    residual_sq = residual @ residual
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if residual_sq <= 1e-4 * (gradient @ gradient):
            break
        hessian_product = (
            matrix.column_sums(curvature * matrix.times(direction))
            + penalty * direction
        )
        step_size = residual_sq / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        residual_sq, prev_residual_sq = residual @ residual, residual_sq
        direction = residual + residual_sq / prev_residual_sq * direction
    return step
