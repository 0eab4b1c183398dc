"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at offsets ``in_pattern`` and ``in_text``."""

    in_pattern: int
    in_text: int
    length: int


def _rolling_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield (start, hash) for each window of ``width`` tokens that has no marked (None) token."""
    outgoing_weight = pow(_HASH_BASE, width, _HASH_MODULUS)
    window_hash = 0
    n_unmarked = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[index - width] * outgoing_weight if n_unmarked > width else 0
        )
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if n_unmarked >= width:
            yield index - width + 1, window_hash


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Tile two token sequences with non-overlapping common substrings, longest first.

    Ties are broken by earliest position in the pattern, then in the text.
    The search length starts at the longest possible and is halved down to ``min_match``.
    """
    pattern, text = [*pattern, None], [*text, None]

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        return (
            pattern[pattern_pos] is not None and pattern[pattern_pos] == text[text_pos]
        )

    def find_maximal_matches(width: int) -> Iterator[tuple[int, int, int]]:
        starts_by_hash = defaultdict(list)
        for pattern_pos, window_hash in _rolling_hashes(pattern, width):
            starts_by_hash[window_hash].append(pattern_pos)
        for text_pos, window_hash in (
            _rolling_hashes(text, width) if starts_by_hash else ()
        ):
            for pattern_pos in starts_by_hash.get(window_hash, ()):
                if not tokens_match(pattern_pos - 1, text_pos - 1):
                    length = 0
                    while tokens_match(pattern_pos + length, text_pos + length):
                        length += 1
                    if length >= width:
                        yield -length, pattern_pos, text_pos

    def mark_tiles(width: int) -> Iterator[Tile]:
        queue = sorted(find_maximal_matches(width))
        while queue:
            neg_length, pattern_pos, text_pos = heapq.heappop(queue)
            length = -neg_length
            unmarked_mask = [
                tokens_match(pattern_pos + i, text_pos + i) for i in range(length)
            ]
            if all(unmarked_mask):
                pattern[pattern_pos : pattern_pos + length] = [None] * length
                text[text_pos : text_pos + length] = [None] * length
                yield Tile(pattern_pos, text_pos, length)
                continue
            for is_unmarked, offsets in groupby(
                range(length), unmarked_mask.__getitem__
            ):
                run = list(offsets)
                if is_unmarked and len(run) >= width:
                    heapq.heappush(
                        queue, (-len(run), pattern_pos + run[0], text_pos + run[0])
                    )

    tiles, width = [], min(len(pattern), len(text))
    while width > min_match:
        width = max(width // 2, min_match)
        tiles += mark_tiles(width)
    return tiles
