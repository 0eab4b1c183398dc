import random
from collections import defaultdict

from feedlens.llm import queries
from feedlens.llm.definitions import COMMON_LINE_REMOVAL_SQL
from feedlens.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import collect_rows, run_sql


def reference_line_dedup(rows, min_documents, keep_first):
    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            if doc_id is not None:
                occurrences[line.encode().strip().lower()].add((doc_id, position))
    doc_counts = {
        key: len({doc_id for doc_id, _ in locations})
        for key, locations in occurrences.items()
    }

    def should_keep(doc_id, position, line):
        key = line.encode().strip().lower()
        is_common = key and doc_counts.get(key, 0) >= min_documents
        if doc_id is None or not is_common:
            return True
        return keep_first and min(occurrences[key]) == (doc_id, position)

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep(doc_id, position, line)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def corpus():
    rng = random.Random(1)
    lines = [
        "Menu",
        " menu\r",
        "\tMENU ",
        "",
        " ",
        "É x",
        "é X",
        "\xa0menu",
        *map(str, range(60)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
        for doc_id in range(40)
    ]
    repeated_line_rows = [(50, "solo\nsolo\nsolo")] * 3
    duplicate_id_rows = [(51, "menu\nown"), (51, "other\nmenu\nmenu\nend")]
    alternating_line_rows = [(52, "menu\nkept\n" * 20_000), (None, "menu")]
    return (
        rows
        + repeated_line_rows
        + duplicate_id_rows
        + alternating_line_rows
        + EDGE_CASE_DOCUMENTS
    )


def test_removes_common_lines_from_all_documents(spark):
    cleaned_df = drop_common_lines(
        with_clashing_columns(spark, corpus()), min_documents=3
    )
    assert not uses_python_udf(cleaned_df)
    actual = to_multiset(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert actual == to_multiset(reference_line_dedup(corpus(), 3, keep_first=False))


def test_keep_first_preserves_first_occurrence(spark, as_if_large):
    rows = [row for row in corpus() if row[0] != 52]
    cleaned_df = drop_common_lines(
        with_clashing_columns(spark, rows), 2, keep_first=True
    )
    actual = to_multiset(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert actual == to_multiset(reference_line_dedup(rows, 2, keep_first=True))


def test_builds_run_length_bitmaps_only_for_changed_documents(spark):
    rows = [(1, "x\nx\na\nb\nc\nx\nd"), (2, "x"), (3, "untouched")]
    bitmaps = build_keep_bitmaps(
        with_clashing_columns(spark, rows), min_documents=2
    ).collect()
    runs = {row.doc_id: list(map(tuple, row.keep_runs)) for row in bitmaps}
    assert runs == {1: [(0, 0, 2), (2, 3, 1)], 2: [(0, 0, 1)]}


def test_empty_input(spark):
    assert drop_common_lines(with_clashing_columns(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = collect_rows(run_sql(sample_dir, COMMON_LINE_REMOVAL_SQL))
    assert collect_rows(queries.common_line_removal(spark, sample_dir)) == expected
