"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from collections.abc import Iterable

# Sentinel that prevents matches across passage boundaries. Safe because words are never empty.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton:
    """Accepts every contiguous word sequence found in a passage, using fewer than 2n states."""

    def __init__(self, passages: Iterable[bytes] = ()):
        self._arcs: list[dict[bytes, int]] = [{}]
        self._fallbacks, self._lengths = [-1], [0]
        self._last = 0
        for passage in passages:
            self.add(passage)

    def add(self, passage: bytes) -> None:
        """Extend the automaton with the words of a passage."""
        transitions = self._arcs
        suffix_links = self._fallbacks
        lengths = self._lengths
        for word in (*passage.split(), _PASSAGE_SEPARATOR):
            state, new_state = self._last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            self._last = new_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[new_state] = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[new_state] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]

    def matching_statistics(self, words: list[bytes]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        transitions = self._arcs
        suffix_links = self._fallbacks
        lengths = self._lengths
        match_lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths
