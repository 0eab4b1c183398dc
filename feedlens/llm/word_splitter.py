"""Normalize and pre-tokenize texts into the words that BPE encodes individually.

The ``tokenizers`` library is the reference implementation of both stages and supports any
tokenizer file and character. For the common lowercasing configuration, a lookup table produces
the same splits many times faster.
"""

import json
import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm.terms import ConcatenatedTexts
from feedlens.llm.tokenizer_file import decode_token_text

_CONTRACTIONS = re.compile("'s|'t|'re|'ve|'m|'ll|'d")
# The configuration that the fast path reproduces: lowercase, then split into contractions, runs of
# letters, single numerals and runs of other symbols, dropping all whitespace.
_LOWER_CASE_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": _CONTRACTIONS.pattern
                    + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Characters that never compose, keep their length when lowercased and have the same class in every
# Unicode version: Latin, Cyrillic, common punctuation, kana, Han and Hangul.
TABULATED_CHARACTERS = re.compile(r"[\x00-įı-ɏЀ-ҁ‐-‧、。ぁ-ゖァ-ヺ" r"一-龥가-힣]*+")
_TABLE_SIZE = 0xD7A4
_WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0"
_SPACE, _LETTER, _NUMERAL, _SIGN = range(4)
_WORD_LIST_TYPE = pa.list_(pa.string())


def _character_class(character: str) -> int:
    if character in _WHITESPACE:
        return _SPACE
    return {"L": _LETTER, "N": _NUMERAL}.get(unicodedata.category(character)[0], _SIGN)


class WordSplitter:
    """The normalizer and pre-tokenizer of a byte-level tokenizer file."""

    def __init__(self, config: dict):
        stages = {stage: config[stage] for stage in _LOWER_CASE_WORDS}
        self._has_tables = stages == _LOWER_CASE_WORDS
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._stages = Tokenizer.from_str(json.dumps({**stages, "model": empty_model}))

    def split(self, texts: list[str]) -> pa.ListArray:
        """Split each text into words, using the lookup-table fast path where possible."""
        mask = [
            self._has_tables and bool(TABULATED_CHARACTERS.fullmatch(text))
            for text in texts
        ]
        slow_words = [
            self._by_library(text) for text, is_fast in zip(texts, mask) if not is_fast
        ]
        fast_words = self._by_table(
            [text for text, is_fast in zip(texts, mask) if is_fast]
        )
        words = pa.concat_arrays([pa.array(slow_words, _WORD_LIST_TYPE), fast_words])
        return (
            words.take(np.argsort(np.argsort(mask, stable=True)))
            if slow_words
            else fast_words
        )

    def _by_library(self, text: str) -> list[str]:
        if self._stages.normalizer is not None:
            text = self._stages.normalizer.normalize_str(text)
        return [
            decode_token_text(word)
            for word, _ in self._stages.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.array(
            [_character_class(chr(code)) for code in range(_TABLE_SIZE)], np.uint8
        )

    def _by_table(self, texts: list[str]) -> pa.ListArray:
        lowercased = ConcatenatedTexts([text.lower() for text in texts])
        classes = self._classes.take(lowercased.code_points)
        is_start = (classes != np.roll(classes, 1)) | (classes == _NUMERAL)
        for contraction in _CONTRACTIONS.finditer(lowercased.joined):
            if is_start[contraction.start()]:
                is_start[contraction.start() + 1], is_start[contraction.end()] = (
                    False,
                    True,
                )
        return lowercased.words(is_start, classes != _SPACE)
