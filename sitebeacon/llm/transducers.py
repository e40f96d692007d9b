"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights are summed along a path."""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Transition = tuple[int, float, Hashable]
"""The output symbol, the weight, and the next state."""


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. `arcs[state][symbol]` lists the transitions for input `symbol`."""

    arcs: list[list[list[Transition]]]
    finals: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        alphabet_size: int,
        start: Hashable,
        get_transitions: Callable[[Hashable, int], Iterable[Transition]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer containing all states reachable from `start` via `get_transitions`."""
        states, state_ids = [start], {start: 0}

        def register_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        arcs = [
            [
                [
                    (output, weight, register_state(target))
                    for output, weight, target in get_transitions(state, symbol)
                ]
                for symbol in range(alphabet_size)
            ]
            for state in states
        ]
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def get_transitions(
            state: tuple[int, int], symbol: int
        ) -> Iterable[Transition]:
            for intermediate, weight, self_next in self.arcs[state[0]][symbol]:
                for output, other_weight, other_next in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight + other_weight, (self_next, other_next)

        return self.from_rule(
            len(self.arcs[0]),
            (0, 0),
            get_transitions,
            lambda state: state[0] in self.finals and state[1] in other.finals,
        )

    def best_weight(self, symbols: Iterable[int]) -> float:
        """Return the maximum weight of any path that accepts `symbols` (Viterbi), or -inf if there is none."""
        scores = {0: 0.0}
        for symbol in symbols:
            prev_scores, scores = scores, {}
            for state, path_weight in prev_scores.items():
                for _, weight, target in self.arcs[state][symbol]:
                    scores[target] = max(
                        path_weight + weight, scores.get(target, -math.inf)
                    )
        return max(
            (weight for state, weight in scores.items() if state in self.finals),
            default=-math.inf,
        )
