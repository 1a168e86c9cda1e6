"""Batched forward-backward algorithm for linear-chain models."""

from itertools import pairwise

import numpy as np

from perkmill.llm.arrays import bounds_from_sizes, owners, segment_positions


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    `scores` has one row per position and one column per label. A label sequence's probability is
    proportional to the exponential of its scores plus `transitions[previous, next]` for all
    adjacent labels. Rows are packed in time-major order, longest chain first, so one matrix
    product advances all chains by one step.
    """
    positions = segment_positions(bounds)
    step_bounds = bounds_from_sizes(np.bincount(positions))
    length_ranks = np.argsort(np.argsort(-np.diff(bounds), kind="stable"))
    packed_idx = step_bounds[positions] + length_ranks[owners(bounds)]
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    steps = [slice(*ends) for ends in pairwise(step_bounds.tolist())]
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]

    forward = emissions / (emissions @ ones)
    for previous, current in step_pairs:
        unnormalized = forward[previous] @ exp_transitions * emissions[current]
        scale = unnormalized @ ones
        forward[current] = unnormalized / scale
        emissions[current] /= scale

    backward = np.ones_like(forward)
    pair_weights = np.zeros_like(exp_transitions)
    for previous, current in reversed(step_pairs):
        weighted_backward = emissions[current] * backward[current]
        backward[previous] = weighted_backward @ exp_transitions.T
        pair_weights += forward[previous].T @ weighted_backward
    return (forward * backward)[packed_idx], pair_weights * exp_transitions
