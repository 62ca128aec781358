"""A suffix automaton over many word sequences that knows the smallest owner of every subsequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """States are sets of subsequences with the same endings; a few hundred bytes per word held."""

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        self.link, self.length = [-1], [0]
        self.step: list[dict] = [{}]
        self.owner: list[int | None] = [None]
        for words, owner in passages:
            state = 0
            for word in words:
                state = self._extend(state, word)
                if self.owner[state] is None or owner < self.owner[state]:
                    self.owner[state] = owner
        # A subsequence also occurs wherever a longer one that ends with it does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            above, owner = self.link[state], self.owner[state]
            if above > 0 and (self.owner[above] is None or owner < self.owner[above]):
                self.owner[above] = owner

    def _new(self, length: int, link: int, step: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        self.owner.append(None)
        return len(self.link) - 1

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """The state of exactly the sequences of ``state`` and ``word``, parted from longer ones in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = twin
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, state: int, word: Hashable) -> int:
        known = self.step[state].get(word)
        if known is not None:
            return self._split(state, word, known)
        added = self._new(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word, self.step[state][word])
        return added

    def owners(self, words: Sequence[Hashable], width: int) -> list[int | None]:
        """For every window of ``width`` words, the smallest owner of a passage that holds it, or None.

        Follows the longest match that ends at each word.
        """
        link, length, step = self.link, self.length, self.step
        found: list[int | None] = []
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            following = step[state].get(word)
            if following is not None:
                state, matched = following, matched + 1
            while length[link[state]] >= width if state else False:
                state = link[state]
                matched = length[state]
            if at >= width:
                found.append(self.owner[state] if matched >= width else None)
        return found
