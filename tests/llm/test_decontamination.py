import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import queries
from feedlens.llm.decontamination import find_contamination
from feedlens.llm.string_tiling import greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    random_text,
    sample_rows,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"
TOKEN_LISTS = st.lists(st.integers(-1, 1), max_size=30)
UNCONTAMINATED_RESULT = (False, 0, None, 0.0, 0)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        matches = [
            a is not None and a == b
            for a, b in zip(pattern[pattern_pos:], text[text_pos:])
        ]
        return [*matches, False].index(False)

    while True:
        starts = product(range(len(pattern)), range(len(text)))
        pattern_pos, text_pos = max(
            starts, key=lambda start: match_length(*start), default=(0, 0)
        )
        if (length := match_length(pattern_pos, text_pos)) < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length


@settings(max_examples=300, deadline=None, database=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_detects_reordered_and_reformatted_items(spark):
    item_words = words(24, "item")
    reordered = [*item_words[16:], "and", *item_words[8:16], *item_words[:8]]
    rows = [
        (1, f"{random_text(20_000, 1)} {', '.join(item_words).upper()}."),
        (2, " ".join(reordered)),
        (2, " ".join(reordered)),
        (None, " ".join(item_words[:12])),
        (3, " ".join(item_words[:11] * 3)),
        (4, " ".join(reversed(item_words))),
    ]
    items = [
        (8, " ".join(item_words)),
        (7, "\n".join(item_words)),
        (5, None),
        (6, "the very same"),
        (None, ""),
    ]
    actual = find_contamination(
        with_clashing_columns(spark, rows + EDGE_CASE_DOCUMENTS),
        with_clashing_columns(spark, items, ITEM_SCHEMA),
    )
    contaminated = [(1, 1.0, 1), (2, 1.0, 3), (2, 1.0, 3), (None, 0.5, 1)]
    expected = [
        (doc_id, True, 1, 7, coverage, n_tiles)
        for doc_id, coverage, n_tiles in contaminated
    ]
    assert to_multiset(actual) == to_multiset(
        expected
        + [
            (doc_id, *UNCONTAMINATED_RESULT)
            for doc_id, _ in rows[4:] + EDGE_CASE_DOCUMENTS
        ]
    )


def test_finds_all_matches_with_high_frequency_seeds(spark, as_if_large):
    rows = [(n, random_text(n % 25, n, vocabulary=4)) for n in range(60)]
    items = [(n, random_text(2 + n, f"item {n}", vocabulary=4)) for n in range(14)]
    expected = []
    for doc_id, text in rows:
        tilings = [
            (n, reference_greedy_tiling(item.split(), text.split(), 3), 2 + n)
            for n, item in items
        ]
        coverages = [
            (n, sum(t[2] for t in tiles) / n_tokens, len(tiles))
            for n, tiles, n_tokens in tilings
        ]
        qualifying_hits = [
            hit for hit in coverages if hit[1] >= max(0.6, min(1, 5 / (2 + hit[0])))
        ]
        hits = sorted(qualifying_hits, key=lambda hit: -hit[1])
        expected.append(
            (doc_id, True, len(hits), *hits[0])
            if hits
            else (doc_id, *UNCONTAMINATED_RESULT)
        )
    benchmark = with_clashing_columns(spark, items, ITEM_SCHEMA)
    actual = find_contamination(
        with_clashing_columns(spark, rows), benchmark, 3, 0.6, min_tokens=5
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, rows, items):
    actual = find_contamination(
        with_clashing_columns(spark, rows),
        with_clashing_columns(spark, items, ITEM_SCHEMA),
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *UNCONTAMINATED_RESULT) for doc_id, _ in rows
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(text) for (text,) in sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert len(actual) == len(texts)
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 0.002 * len(texts)
    )
