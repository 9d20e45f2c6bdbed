"""Shared utilities for the two text classifiers: hashed character n-grams and optimisers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of n-gram start positions hashed at a time, which bounds memory for long texts.
_WINDOW = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CodePointBatch:
    """A batch of texts stored as one code point array, with start and end offsets per text."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths

    def ngrams(
        self, sizes: range, hash_bits: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(size, offset, buckets)`` with the hash buckets of the n-grams from ``offset``.

        Some n-grams cross text boundaries; callers must filter those out.
        """
        for offset in range(0, len(self.points), _WINDOW):
            points = self.points[offset : offset + _WINDOW + sizes[-1] - 1].astype(
                np.uint64
            )
            hashes = np.ones(len(points) + 1, np.uint64)
            for size in range(1, min(sizes[-1], len(points)) + 1):
                hashes = (hashes[:-1] + points[size - 1 :]) * _HASH_MULTIPLIER
                if size in sizes:
                    yield size, offset, (
                        hashes[:_WINDOW] >> np.uint64(64 - hash_bits)
                    ).view(np.int64)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: np.ndarray | float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise using Adam with linear learning rate decay, clipping weights at ``lower_bounds``."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.02 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / steps) * direction, lower_bounds
        )
    return weights


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    lower_bounds: np.ndarray,
    hessian_diag: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex function using L-BFGS, starting at zero and subject to ``lower_bounds``.

    ``objective`` returns the loss and gradient. It is called at most ``max_evaluations`` times,
    since each call may trigger a Spark job. ``hessian_diag`` is an estimate of the Hessian's
    diagonal.
    """
    weights = np.zeros(len(lower_bounds))
    history = []
    step_scale = 1.0
    loss, grad = objective(weights)
    for _ in range(max_evaluations - 1):
        free_mask = (weights > lower_bounds) | (grad < 0)
        direction = free_mask * _two_loop_recursion(
            grad * free_mask, history[-10:], free_mask, hessian_diag
        )
        # The loss is non-negative, so cap the step's predicted decrease at the current loss.
        step_size = step_scale * min(1, loss / max(direction @ grad, 1e-300))
        trial_weights = np.maximum(weights - step_size * direction, lower_bounds)
        trial_loss, trial_grad = objective(trial_weights)
        if trial_loss > loss:
            step_scale /= 4
            continue
        history.append((trial_weights - weights, trial_grad - grad))
        converged = step_scale == 1 and loss - trial_loss <= tolerance * loss
        weights = trial_weights
        loss = trial_loss
        grad = trial_grad
        step_scale = 1.0
        if converged:
            break
    return weights


def _two_loop_recursion(
    grad: np.ndarray, history: list, free_mask: np.ndarray, hessian_diag: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to the free weights (Nocedal, 1980).

    In each history pair, ``s`` is the change in weights and ``y`` is the change in gradient.
    """
    pairs = [(s * free_mask, y * free_mask) for s, y in history]
    pairs, alphas = [(s, y) for s, y in pairs if s @ y > 0], []
    for s, y in reversed(pairs):
        alphas.append(s @ grad / (s @ y))
        grad = grad - alphas[-1] * y
    direction = grad / hessian_diag
    for s, y in pairs[-1:]:
        direction *= s @ y / (y @ (y / hessian_diag))
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction += s * (alpha - y @ direction / (s @ y))
    return direction
