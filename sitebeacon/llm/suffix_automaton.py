"""Suffix automaton over a shard of reference passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches every word-level substring of the given passages and tracks the earliest document containing each."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        """Build the automaton from `(doc_id, words)` pairs, which must be sorted by ascending id."""
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_docs = [0]
        last = 0
        for index, (doc_id, words) in enumerate(passages):
            # Append a unique separator so that matches cannot cross passage boundaries.
            last = self._append(last, doc_id, (*words, (index,)))

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with id below `before_doc_id`."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_docs = self._first_docs
        state, length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, words: Sequence[Hashable], before_doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield `(start, end)` for every match of at least `min_words` that cannot be extended in either direction."""
        match_lengths = self.matching_statistics(words, before_doc_id)
        for end, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        ):
            if next_length <= length and length >= min_words:
                yield end - length, end

    def _append(self, last: int, doc_id: int, words: Iterable[Hashable]) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_docs = self._first_docs
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state >= 0:
                links[last] = (
                    target
                    if lengths[target] == lengths[state] + 1
                    else self._split(state, word, target)
                )
        return last

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone `target` into a new state for its shorter substrings, which now have an additional end position."""
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._links.append(self._links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._first_docs.append(self._first_docs[target])
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone
