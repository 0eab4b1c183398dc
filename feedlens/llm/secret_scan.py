"""Credential detection in text, using regex patterns and assignments to sensitive names."""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.assignments import Token, parse_assignments
from feedlens.llm.batches import Columns, decode_texts, select_id_and_bytes, map_batches

# Secret kind -> (pattern, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
LITERAL = "literal"
_KINDS = [*PATTERNS, LITERAL]

# How strongly each name suffix indicates a credential.
_SENSITIVE_SUFFIX_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "accesskey": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "credential": 0.9,
    "pwd": 0.9,
    "token": 0.9,
    "authorization": 0.8,
    "auth": 0.7,
    "pass": 0.7,
    "key": 0.55,
}
# Placeholder credentials used in documentation and templates.
_PLACEHOLDER_PATTERN = re.compile(
    r"<.*>|\{\{.*\}\}|%\(?\w*\)?s?|(your|my)[ _-].*|.*(change_?me|example|redacted|xxxx).*",
    re.IGNORECASE,
)
# An unquoted value matching this pattern is treated as prose or an unresolved variable.
_PLAIN_NAME_PATTERN = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+[.!?]*")
# Total entropy at which a literal gets the maximum score.
_FULL_SCORE_ENTROPY_BITS = 40

Span = tuple[str, int, int, float]


def _score_name_sensitivity(name: str) -> float:
    letters = re.sub("[^a-z]", "", name.lower())
    matches = (
        suffix
        for suffix in _SENSITIVE_SUFFIX_WEIGHTS
        if letters.endswith((suffix, suffix + "s"))
    )
    return max(map(_SENSITIVE_SUFFIX_WEIGHTS.get, matches), default=0.0)


def _score_literal(literal: Token) -> float:
    """Score a literal's plausibility as a real credential from 0 to 1, based on its entropy."""
    text = literal.text
    if (
        _PLACEHOLDER_PATTERN.fullmatch(text)
        or literal.kind == "word"
        and _PLAIN_NAME_PATTERN.fullmatch(text)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    )
    return min(1.0, entropy_bits / _FULL_SCORE_ENTROPY_BITS)


def _find_literal_spans(text: str) -> Iterator[Span]:
    """Yield literal spans, each weighted by the most sensitive name its value flows into."""
    assignments = parse_assignments(text)
    sensitivity = [
        _score_name_sensitivity(assignment.name) for assignment in assignments
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        for source in assignment.sources:
            sensitivity[source] = max(sensitivity[source], sensitivity[index])
        if sensitivity[index]:
            for literal in assignment.literals:
                yield LITERAL, literal.start, literal.end, sensitivity[
                    index
                ] * _score_literal(literal)


def _find_secret_spans(text: str, min_score: float) -> list[Span]:
    lowered = text.lower() if "=" in text or ":" in text or "</" in text else ""
    may_assign_secret = any(suffix in lowered for suffix in _SENSITIVE_SUFFIX_WEIGHTS)
    spans = [
        (kind, *match.span(), 1.0)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        if may_assign_secret or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    if may_assign_secret:
        spans += [span for span in _find_literal_spans(text) if span[3] >= min_score]
    return sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))


def find_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and its secret ``spans`` (``kind``, ``start``, ``end``, ``score``).

    The kinds in :data:`PATTERNS` span whole regex matches. A ``literal`` is a constant that flows
    into a sensitive name, directly or through other variables, concatenation or interpolation. Its
    score is the name's sensitivity times the literal's plausibility, and must be at least
    ``min_score``. Spans are end-exclusive code point ranges, may overlap, and are sorted by start
    and then kind.

    Returns one row per input row, including duplicates and rows with a null id. Empty input gives
    empty output. Null or empty texts have no spans, long texts are never truncated, and other
    columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], [
            _find_secret_spans(text, min_score) for text in decode_texts(batch["text"])
        ]

    schema = "doc_id bigint, spans array<struct<kind string, start int, end int, score double>>"
    return map_batches(select_id_and_bytes(documents), scan_batch, schema)
