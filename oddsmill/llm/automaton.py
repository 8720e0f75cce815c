"""A generalised suffix automaton for matching the substrings of a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; state 0 is the empty string.

    ``moves`` holds the transitions, ``lengths`` the length of each state's longest substring, and
    ``links`` the suffix links (the state of the longest suffix with more end positions). There are
    at most two states per input symbol.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``width`` symbols in an indexed sequence."""
        state = 0
        for count, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                yield state

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state(self.lengths[last] + 1, 0, {})
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the transition target, cloning it first if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], {**self.moves[target]}
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone
