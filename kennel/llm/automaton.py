"""A generalised suffix automaton over sequences of hashable symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognises every consecutive run of symbols of the sequences added to it.

    State 0 is the empty run.  ``following[s]`` maps a symbol to the next state,
    ``length[s]`` is the longest run that ends in state s and ``shorter[s]`` the
    state of its longest suffix that also occurs elsewhere.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]] = ()) -> None:
        self.following: list[dict[Hashable, int]] = [{}]
        self.length = [0]
        self.shorter = [-1]
        for sequence in sequences:
            self.add(sequence)

    def add(self, sequence: Sequence[Hashable]) -> None:
        """Add every run of the sequence."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, following: dict[Hashable, int], shorter: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _extend(self, last: int, symbol: Hashable) -> int:
        known = self.following[last].get(symbol)
        if known is not None:
            return self._exactly(last, symbol, known)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and symbol not in self.following[state]:
            self.following[state][symbol] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exactly(state, symbol, self.following[state][symbol])
        return new

    def _exactly(self, state: int, symbol: Hashable, target: int) -> int:
        """The state whose longest run is that of ``state`` plus the symbol; splits the target if it is longer."""
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(self.length[state] + 1, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = split
        while state >= 0 and self.following[state].get(symbol) == target:
            self.following[state][symbol] = split
            state = self.shorter[state]
        return split
