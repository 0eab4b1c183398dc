"""Vectorized word splitting for batches of texts, avoiding a per-word Python loop."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

# Unicode has no letters or numerals at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x34000


class ConcatenatedTexts:
    """Texts joined into one string with a space around each, along with its ``code_points``."""

    def __init__(self, texts: list[str]):
        self.joined = " ".join(["", *texts, ""])
        self.code_points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def words(self, is_start: np.ndarray, in_word: np.ndarray) -> pa.ListArray:
        """Split before each ``is_start`` character; keep segments whose start is ``in_word``."""
        starts = np.flatnonzero(is_start)
        encoded = self.joined.encode()
        char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
        boundaries = np.append(char_offsets[starts], len(encoded)).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(boundaries), pa.py_buffer(encoded)
        )
        is_word = in_word[starts]
        offsets = np.searchsorted(starts[is_word], self._text_starts)
        return pa.ListArray.from_arrays(offsets, segments.filter(is_word))


@cache
def _term_character_mask() -> np.ndarray:
    categories = map(
        unicodedata.category, map(chr, range(_LETTER_CODE_POINT_LIMIT + 1))
    )
    return np.array([category[0] in "LMN" for category in categories])


def extract_terms(texts: list[str]) -> pa.ListArray:
    """Extract lowercase terms (runs of Unicode letters, marks and numerals) from each text."""
    lowered = ConcatenatedTexts([text.lower() for text in texts])
    in_term = _term_character_mask().take(lowered.code_points, mode="clip")
    return lowered.words(in_term != np.roll(in_term, 1), in_term)
