"""Compute upper bounds on pairwise cosine similarity from short vector prefixes.

The cosine of two unit vectors is at most the dot product of their prefixes plus the product of
their suffix norms (Anastasiu and Karypis, "L2AP", 2014). After a PCA rotation that puts the
highest-variance axes first, a short prefix is enough to prune most pairs.
"""

from __future__ import annotations

import numpy as np

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate sample size for choosing the rotation and prefix length. Neither affects the result.
_SAMPLE_ROWS = 512
_NUM_CANDIDATE_LENGTHS = 8
# Per-coordinate cost of a full double-precision comparison, relative to computing a bound.
_FULL_COMPARISON_COST = 4


def compute_bounding_prefixes(
    unit_vectors: np.ndarray, threshold: float, band_rows: int
) -> np.ndarray:
    """Return shorter vectors whose dot products are upper bounds on those of ``unit_vectors``.

    The prefix length minimizes the estimated cost, assuming a row is fully compared with a whole
    band of ``band_rows`` rows whenever its bound with any of them exceeds ``threshold``. If the
    full length is cheapest, the input is returned unchanged.
    """
    sample = unit_vectors[:: max(len(unit_vectors) // _SAMPLE_ROWS, 1)]
    dimension = unit_vectors.shape[1]
    centred = sample - sample.mean(axis=0)
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]

    def estimate_cost(length: int) -> float:
        prefixes = _project_to_prefixes(sample, principal_axes[:, :length]).astype(
            np.float32
        )
        pass_rate = (
            np.count_nonzero(prefixes @ prefixes.T > threshold) - len(prefixes)
        ) / len(prefixes) ** 2
        return length + _FULL_COMPARISON_COST * dimension * min(
            pass_rate * band_rows, 1
        )

    candidate_lengths = {
        -(-dimension * step // _NUM_CANDIDATE_LENGTHS)
        for step in range(1, _NUM_CANDIDATE_LENGTHS + 1)
    }
    best_length = min(candidate_lengths, key=estimate_cost)
    return (
        _project_to_prefixes(unit_vectors, principal_axes[:, :best_length])
        if best_length < dimension
        else unit_vectors
    )


def _project_to_prefixes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project the vectors onto ``axes`` and append the residual norm as the last coordinate."""
    projected = unit_vectors @ axes
    return np.column_stack(
        [projected, np.sqrt(np.maximum(1 - (projected**2).sum(axis=1), 0))]
    )
