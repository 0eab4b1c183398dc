"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a self-loop for each base symbol, then applies each merge
``u v`` in rank order:

* wherever a transition ``u`` is followed by a transition ``v``, a transition ``uv`` is added;
* the ``u`` transitions are redirected to a new copy of their target state with no ``v`` transition.

All transitions with the same label share a target state, so the table needs one row per label. Each
row lists the labels forbidden in that state. Labels are numbered so that each merge forbids one
contiguous interval.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

_NONE = -1


def _compute_label_intervals(
    n_symbols: int, merges: Sequence[tuple[int, int]]
) -> tuple[list, list]:
    """Return each token's label and the interval of labels that each merge forbids.

    A state with no ``v`` transition never gains one for a later merge that starts with ``v``.
    Numbering tokens depth-first by their left part, latest merge first, puts those labels directly
    after ``v``.
    """
    subtree_sizes = [1] * (n_symbols + len(merges))
    offsets = [0] * len(merges)
    widths = [0] * len(merges)
    for rank in reversed(range(len(merges))):
        left, right = merges[rank]
        offsets[rank] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[n_symbols + rank]
        widths[rank] = subtree_sizes[right]
    labels = [0]
    for size in subtree_sizes[: n_symbols - 1]:
        labels.append(labels[-1] + size)
    for (left, _), offset in zip(merges, offsets):
        labels.append(labels[left] + offset)
    forbidden_intervals = [
        (labels[right], labels[right] + width)
        for (_, right), width in zip(merges, widths)
    ]
    return labels, forbidden_intervals


def _merge_interval(bounds: array, start: int, end: int) -> array:
    """Return the sorted half-open interval ``bounds`` with ``[start, end)`` merged in."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]


class MergeAutomaton:
    """A tokenization DFA built from a list of BPE merges.

    Token ids below ``n_symbols`` are the base symbols. Merge ``i`` combines two earlier tokens into
    token ``n_symbols + i``. Words are strings with one character per symbol.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        labels, forbidden_intervals = _compute_label_intervals(n_symbols, merges)
        token_texts = {labels[symbol]: chr(symbol) for symbol in range(n_symbols)}
        self._gaps_after = [array("i")] * len(labels)
        for (left, right), merged, interval in zip(
            merges, labels[n_symbols:], forbidden_intervals
        ):
            left, right = labels[left], labels[right]
            forbidden_bounds = self._gaps_after[left]
            if (
                left in token_texts
                and right in token_texts
                and bisect_right(forbidden_bounds, right) % 2 == 0
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._gaps_after[merged] = self._gaps_after[right]
                self._gaps_after[left] = _merge_interval(forbidden_bounds, *interval)
        self._tokens = sorted(range(len(labels)), key=labels.__getitem__)
        self._index_spellings(token_texts)

    def _index_spellings(self, token_texts: dict[int, str]) -> None:
        """Map each token prefix to the label of the longest token it starts with."""
        self._longest = {"": _NONE}
        self._shorter, self._lengths = [_NONE] * len(self._tokens), [0] * len(
            self._tokens
        )
        for label, text in sorted(token_texts.items(), key=lambda entry: len(entry[1])):
            for length in range(1, len(text) + 1):
                self._longest.setdefault(
                    text[:length], self._longest[text[: length - 1]]
                )
            self._shorter[label], self._lengths[label] = self._longest[text], len(text)
            self._longest[text] = label

    def path(self, word: str) -> list[int]:
        """Return the token ids along the unique accepting path for ``word``.

        Tries the longest match first at each state, backtracking as needed. Each prefix has at most
        one path, so no position is reached twice and the running time is linear in the word length.
        """
        longest_match = self._longest
        shorter_match = self._shorter
        lengths = self._lengths
        forbidden_after = self._gaps_after
        stack = []
        position = 0
        word_length = len(word)
        while position < word_length:
            end = position + 1
            while end < word_length and word[position : end + 1] in longest_match:
                end += 1
            label = longest_match[word[position:end]]
            while stack and (
                label == _NONE or bisect_right(forbidden_after[stack[-1]], label) % 2
            ):
                if label == _NONE:
                    label = stack.pop()
                    position -= lengths[label]
                label = shorter_match[label]
            stack.append(label)
            position += lengths[label]
        return [self._tokens[label] for label in stack]
