"""Batched forward-backward algorithm for linear-chain conditional random fields (CRFs)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Label probabilities per position, given the full chain (``marginals``) or the chain so far (``filtered``)."""

    marginals: np.ndarray
    filtered: np.ndarray

    def expected_transitions(
        self, transitions: np.ndarray, target_positions: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each label transition over the steps ending at ``target_positions``."""
        transition_potentials = np.exp(transitions)
        prev_filtered = self.filtered[target_positions - 1]
        return transition_potentials * (
            prev_filtered.T
            @ (
                self.marginals[target_positions]
                / (prev_filtered @ transition_potentials)
            )
        )


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label scores, scaling each row to a maximum of 1 and clipping small values to avoid underflow."""
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -30), dtype=np.float32
    )


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior for a batch of chains with the given ``lengths``.

    ``emissions`` holds the concatenated ``compute_potentials`` output for all chains, and ``transitions[i, j]`` is the
    score of label j following label i. Rows are packed in time-major order, longest chain first, so that each time
    step is a single matrix product over contiguous rows.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = np.append(0, np.cumsum(batch_sizes))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(len(emissions)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    packed_indices = step_offsets[positions] + np.repeat(length_ranks, lengths)
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_offsets, step_offsets[1:], batch_sizes[1:]
        )
    ]

    transition_potentials = np.exp(transitions, dtype=np.float32)
    ones = np.ones_like(transition_potentials)
    packed_emissions = np.empty_like(emissions)
    packed_emissions[packed_indices] = emissions
    forward = packed_emissions / (packed_emissions @ ones)
    backward = np.ones_like(packed_emissions)
    for previous, current in steps:
        message = (forward[previous] @ transition_potentials) * packed_emissions[
            current
        ]
        forward[current] = message / (message @ ones)
    for previous, current in reversed(steps):
        message = (
            backward[current] * packed_emissions[current]
        ) @ transition_potentials.T
        backward[previous] = message / (message @ ones)
    backward *= forward
    return Posterior(
        (backward / (backward @ ones)).take(packed_indices, axis=0),
        forward.take(packed_indices, axis=0),
    )
