import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import queries
from feedlens.llm.definitions import REPEATED_PASSAGE_REMOVAL_SQL
from feedlens.llm.substring_dedup import drop_repeated_passages
from feedlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import LARGE_SCALE_CONF, collect_rows, run_sql, with_settings

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def brute_force_dedup(rows, window_size):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_windows(doc_id, tokens):
        starts = range(len(tokens) - window_size + 1) if doc_id is not None else ()
        return [(start, tuple(tokens[start : start + window_size])) for start in starts]

    min_doc_ids = {}
    for doc_id, tokens in tokenized_docs:
        for _, passage in get_windows(doc_id, tokens):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, tokens in tokenized_docs:
        starts = [
            start
            for start, passage in get_windows(doc_id, tokens)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        yield doc_id, b" ".join(retained_tokens).decode(), len(tokens), len(
            removed_positions
        )


def corpus():
    """Build documents with random repeats, near-duplicates, and a partial overlap with an earlier document."""
    rng = random.Random(3)
    rows = [(n, random_text(rng.randrange(60), n, vocabulary=2)) for n in range(40)]
    for doc_id in range(100, 400):
        near_duplicate = words(90, "original")
        near_duplicate[rng.randrange(90)] = f"edit{doc_id % 7}"
        rows.append((doc_id, " \n".join(near_duplicate)))
    passage = words(30, "passage")
    rows += [
        (
            500,
            random_text(20, "a")
            + " "
            + " ".join(passage[:7])
            + " "
            + random_text(20, "b"),
        )
    ]
    rows += [(doc_id, " ".join(passage)) for doc_id in (502, 501, 501, None)]
    rows += [
        (600, random_text(12, "own") + " " + random_text(12, "own")),
        (600, "x " + random_text(12, "own")),
    ]
    return rows + [
        (700, "echo " * 300),
        (701, "echo " * 10),
        (702, "Echo " * 10),
        *EDGE_CASE_DOCUMENTS,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORD_LISTS, max_size=3), WORD_LISTS)
def test_matching_statistics_returns_longest_match_lengths(passages, tokens):
    def get_longest_match_length(end):
        suffixes = (b"".join(tokens[start:end]) for start in range(end))
        return max(
            (len(s) for s in suffixes if any(s in b"".join(p) for p in passages)),
            default=0,
        )

    automaton = SuffixAutomaton(map(b" ".join, passages))
    assert automaton.matching_statistics(tokens) == [
        get_longest_match_length(end + 1) for end in range(len(tokens))
    ]


@pytest.mark.parametrize(
    ("broadcast_words", "session_settings"), [(50_000, {}), (0, LARGE_SCALE_CONF)]
)
def test_results_match_brute_force(spark, broadcast_words, session_settings):
    documents = with_clashing_columns(spark, corpus())
    with with_settings(spark, session_settings):
        rows = drop_repeated_passages(documents, 10, broadcast_words).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        brute_force_dedup(corpus(), 10)
    )
    for row in rows:
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds))
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed


def test_handles_empty_input(spark):
    assert drop_repeated_passages(with_clashing_columns(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = collect_rows(run_sql(sample_dir, REPEATED_PASSAGE_REMOVAL_SQL))
    assert collect_rows(queries.repeated_passage_removal(spark, sample_dir)) == expected
