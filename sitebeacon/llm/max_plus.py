"""Find the maximum-weight path through a chain of max-plus matrices using an associative scan."""

from collections.abc import Sequence

import numpy as np


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product of `left` and `right`. This operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the maximum-weight path from state 0 to state 0, as the states before each matrix and after the last.

    Adjacent matrices are recursively multiplied in pairs until one remains. Backtracking then recovers the
    intermediate state of each pair from its known start and end states.
    """
    if len(matrices) == 1:
        if matrices[0][0, 0] == -np.inf:
            raise ValueError("No path leads through these matrices.")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    boundary_states = find_best_path(
        [*(multiply(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, boundary_states, boundary_states[1:]
    ):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + boundary_states[len(pairs) :]
