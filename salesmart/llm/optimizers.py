"""Gradient-based optimizers that update NumPy weights in place."""

from collections.abc import Sequence

import numpy as np

from salesmart.llm.arrays import sum_by_group


class Adam:
    """Adam optimizer (Kingma and Ba) for small dense weights."""

    def __init__(
        self, weights: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ):
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, self._moments
        ):
            exp_avg += (1 - self._momentum) * (grad - exp_avg)
            exp_avg_sq += (1 - self._memory) * (grad * grad - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


class SparseAdagrad:
    """Adaptive dual averaging with a group penalty (Duchi et al., 2011), for embedding tables.

    A row stays zero until the norm of its accumulated gradient exceeds ``penalty``. This avoids
    overfitting to words that appear in a labelled text only by chance.
    """

    def __init__(
        self,
        table: np.ndarray,
        learning_rate: float = 0.3,
        penalty: float = 0.3,
        damping: float = 0.1,
    ):
        self._table = table
        self._rate = learning_rate
        self._penalty = penalty
        self._totals = np.zeros_like(table)
        self._squares = np.full(len(table), damping, table.dtype)

    def step(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one gradient per row index in ``indices``, summing those of duplicate indices."""
        indices, inverse = np.unique(indices, return_inverse=True)
        grad = sum_by_group(inverse, gradients, len(indices))
        self._squares[indices] += (grad * grad).sum(axis=1)
        self._totals[indices] = grad_sums = self._totals[indices] + grad
        shrink_factor = 1 - self._penalty / np.maximum(
            np.linalg.norm(grad_sums, axis=1), self._penalty
        )
        self._table[indices] = (
            grad_sums
            * (-self._rate * shrink_factor / np.sqrt(self._squares[indices]))[:, None]
        )
