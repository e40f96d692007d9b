"""Batched inference for linear-chain conditional random fields (CRFs) over chains of any length."""

import numpy as np

from sitebeacon.llm.arrays import counts_to_offsets, expand_group_indices

BLOCK_LENGTH = 256

_ROUNDING_STEPS = 64


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal probability of each label at each position, and the expected transition counts.

    `scores` holds log-potentials, with one row per label and one column per position in the concatenated chains of
    the given `lengths`. `transitions[a, b]` is the log-potential of label b following label a.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    transition_matrix = np.exp(transitions).astype(emissions.dtype)
    forward = emissions * _compute_messages(emissions, lengths, transition_matrix)
    backward = _compute_messages(
        emissions[:, ::-1], lengths[::-1], transition_matrix.T
    )[:, ::-1]

    left = forward[:, :-1]
    right = (emissions * backward)[:, 1:]
    is_same_chain = expand_group_indices(lengths)[1][1:] > 0
    pair_weights = (
        left * is_same_chain / (left * (transition_matrix @ right)).sum(axis=0)
    ) @ right.T
    marginals = forward * backward
    return marginals / marginals.sum(axis=0), pair_weights * transition_matrix


def split_chain_lengths(lengths: np.ndarray, longest: int) -> np.ndarray:
    """Split each chain every `longest` positions and return the lengths of the resulting blocks."""
    chain_indices, block_indices = expand_group_indices(-(-lengths // longest))
    return np.minimum(lengths[chain_indices] - block_indices * longest, longest)


def _compute_messages(
    emissions: np.ndarray, lengths: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute the message into each position from all earlier positions in its chain, up to a scale factor.

    Chains are split into blocks processed in lockstep, so a very long chain takes no more steps than a short one.
    Each block then receives the previous block's message and propagates it until the messages converge.
    The influence of earlier positions decays quickly, so this usually stops after a few positions.
    """
    block_lengths = split_chain_lengths(lengths, BLOCK_LENGTH)
    order, steps = _build_step_schedule(block_lengths)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    split_points = np.setdiff1d(
        counts_to_offsets(block_lengths), counts_to_offsets(lengths)
    )
    emissions = emissions.take(order, axis=1)
    messages = np.ones_like(emissions)
    tolerance = _ROUNDING_STEPS * np.finfo(emissions.dtype).eps

    def propagate(columns: slice | np.ndarray) -> np.ndarray:
        outgoing = transition_matrix.T @ (messages[:, columns] * emissions[:, columns])
        return outgoing / outgoing.sum(axis=0)

    def update_messages(
        previous: slice | np.ndarray, current: slice | np.ndarray
    ) -> bool:
        updated = propagate(previous)
        has_changed = (
            np.abs(updated - messages[:, current]) > tolerance * updated
        ).any()
        messages[:, current] = updated
        return has_changed

    for previous, current in steps:
        messages[:, current] = propagate(previous)
    while update_messages(inverse_order[split_points - 1], inverse_order[split_points]):
        for previous, current in steps:
            if not update_messages(previous, current):
                break
    return messages.take(inverse_order, axis=1)


def _build_step_schedule(
    block_lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the positions of all blocks in time-major order, and the (previous, current) slices for each step."""
    active_counts = np.cumsum(np.bincount(block_lengths)[:0:-1])[::-1]
    time_steps, block_ranks = expand_group_indices(active_counts)
    offsets = counts_to_offsets(active_counts).tolist()
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(offsets, offsets[1:], offsets[2:])
    ]
    return (
        counts_to_offsets(block_lengths)[np.argsort(-block_lengths, kind="stable")][
            block_ranks
        ]
        + time_steps,
        steps,
    )
