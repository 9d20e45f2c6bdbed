"""Batched forward-backward inference for linear-chain models."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Chains longer than 4 * _BLOCK_WORDS are split into blocks, provided there are few enough labels
# for a block's transfer matrix to be cheaper than stepping through it. Neither constant affects
# the result.
_BLOCK_WORDS = 1 << 10
_MAX_BLOCKED_LABELS = 16


class Posterior(NamedTuple):
    """Per-word label marginals and the expected count of each label transition."""

    words: np.ndarray
    pairs: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the exact posterior for chains concatenated in ``scores``, one row per word.

    A label sequence's weight is the exponential of the sum of its emission scores and its
    ``transitions[from, to]``. Long chains are split into blocks. The forward and backward messages
    from the rest of the chain are added to the scores of each block's first and last word, so the
    blocks can be batched like short chains.
    """
    is_long = (lengths > 4 * _BLOCK_WORDS) & (len(transitions) <= _MAX_BLOCKED_LABELS)
    scores = scores.copy() if is_long.any() else scores
    ends = np.cumsum(lengths)
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float64)
    boundary_counts = 0
    boundaries = [ends]
    for start, stop in zip((ends - lengths)[is_long], ends[is_long]):
        boundary_counts += _split_blocks(scores[start:stop], transition_weights)
        boundaries.append(np.arange(start, stop, _BLOCK_WORDS))
    marginals, pair_counts = _batched_forward_backward(
        scores, transitions, np.diff(np.sort(np.hstack(boundaries)), prepend=0)
    )
    return Posterior(marginals, pair_counts + boundary_counts)


def _split_blocks(scores: np.ndarray, transition_weights: np.ndarray) -> np.ndarray:
    """Add the messages at block boundaries to one chain's scores, in place.

    Returns the expected transition counts across those boundaries.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    transfer = emissions[::_BLOCK_WORDS, None] * np.eye(len(transition_weights))
    for step in range(1, _BLOCK_WORDS):
        step_emissions = emissions[step::_BLOCK_WORDS, None]
        unscaled = transfer[: len(step_emissions)] @ transition_weights * step_emissions
        transfer[: len(step_emissions)] = unscaled / unscaled.max(
            axis=(1, 2), keepdims=True
        )

    alpha, beta = np.empty((2, len(transfer) - 1, len(transition_weights)))
    forward_msg = backward_msg = np.ones(len(transition_weights))
    for i in range(len(alpha)):
        alpha[i], beta[~i] = forward_msg @ transfer[i], transfer[~i] @ backward_msg
        forward_msg = alpha[i] @ transition_weights
        backward_msg = transition_weights @ beta[~i]
        forward_msg = forward_msg / forward_msg.max()
        backward_msg = backward_msg / backward_msg.max()
        scores[(i + 1) * _BLOCK_WORDS] += np.log(forward_msg)
        scores[(len(alpha) - i) * _BLOCK_WORDS - 1] += np.log(backward_msg)
    pair_weights = alpha[:, :, None] * transition_weights * beta[:, None]
    return (pair_weights / pair_weights.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _batched_forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Run forward-backward on all chains at once, with one matrix product per time step.

    Words are rearranged into time-major order, longest chain first. Rescaling at each step
    prevents underflow and overflow for chains of any length.
    """
    if not len(scores):
        return Posterior(scores, np.zeros_like(transitions))
    steps = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    step_offsets = np.concatenate([[0], np.cumsum(np.bincount(steps))])
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, lengths)

    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(transition_weights), 1), scores.dtype)
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    step_ranges = list(pairwise(step_offsets.tolist()))
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in pairwise(step_ranges)
    ]

    forward = emissions.copy()
    for prev, curr in step_slices:
        unscaled = (forward[prev] @ transition_weights) * emissions[curr]
        forward[curr] = unscaled / (unscaled @ ones)

    backward = np.ones_like(scores)
    pair_counts = np.zeros_like(transitions)
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        backward_msg = weighted_backward @ transition_weights.T
        normalizer = (forward[prev] * backward_msg) @ ones
        backward[prev] = backward_msg / normalizer
        pair_counts += forward[prev].T @ (weighted_backward / normalizer)

    forward *= backward
    return Posterior(
        (forward / (forward @ ones))[packed_indices], pair_counts * transition_weights
    )
