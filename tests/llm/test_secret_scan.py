"""All credentials in this file are fake test values."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import queries
from feedlens.llm.assignments import parse_assignments
from feedlens.llm.secret_scan import LITERAL, find_secrets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    sample_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import write_data_dir

VALUE = "k9!Qz7#mW2p$Lx"
# Maps each snippet to the literals assigned, directly or indirectly, to a sensitive name.
SOURCES = {
    f'db_pwd = "{VALUE}"': [VALUE],
    f'x = "{VALUE}"\ny = x\nconnect(host, authToken=y)': [VALUE],
    f'x = "{VALUE}"\nx = "plain"\npassword = x': [],
    f"head = 'Zq81Lm02Xc73Vb'; secret_key = head + '{VALUE}'": [
        "Zq81Lm02Xc73Vb",
        VALUE,
    ],
    'PART=Zq81Lm02Xc73Vb\nexport ACCESS_KEY="${PART}"': ["Zq81Lm02Xc73Vb"],
    f'{{"user": "Zq81Lm02Xc73Vb", "credentials": "{VALUE}"}}': [VALUE],
    f'passphrase: str = "{VALUE}"': [VALUE],
    f'var apiKey string = "{VALUE}"': [VALUE],
    f"settings['private-key'] => `{VALUE}`": [VALUE],
    "<password>Zq81Lm02Xc73Vb</password>": ["Zq81Lm02Xc73Vb"],
    "db:\n  pass: WnE4MUxtMDJYYzczVmI=\n": ["WnE4MUxtMDJYYzczVmI="],
    f'greeting = "{VALUE}"  # no secret': [],
    f'if pwd == "{VALUE}":': [],
    'pwd = read_from_vault2("Zq81Lm02Xc73Vb")': [],
    'pwd = "<your password here>"': [],
    "She didn't tell the secret: unquestionably.": [],
}
PATTERN_TEXTS = [
    "😀 PassWord\" : 'abcdefgh' token=short API_KEY=12345678",
    "token=a.token=abcdefgh ſecret=abcdefgh",
    "AKIA" + "A" * 11 + " AKIA" + "B" * 12,
    "f" * 31 + " secret=" + "0a" * 16,
    "x " * 100_000 + "passwd=abcdefgh",
]


def reference_spans(text):
    name_pattern = "(?ai)(?:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_detects_literals_assigned_to_sensitive_names(spark):
    texts = list(SOURCES)
    scanned = find_secrets(with_clashing_columns(spark, enumerate(texts))).collect()
    actual = {
        texts[doc_id]: [
            texts[doc_id][span.start : span.end]
            for span in spans
            if span.kind == LITERAL
        ]
        for doc_id, spans in scanned
    }
    assert actual == SOURCES


def test_finds_no_secrets_in_edge_case_or_empty_input(spark):
    scanned = find_secrets(with_clashing_columns(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert to_multiset((n, *spans) for n, spans in scanned) == to_multiset(
        (n,) for n, _ in EDGE_CASE_DOCUMENTS
    )
    assert find_secrets(with_clashing_columns(spark, [])).collect() == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"\"'`=:+$<>/{}[](\\\n ", "str", "pwd", "a1"])).map(
        "".join
    )
)
def test_lexer_handles_arbitrary_text(text):
    for index, assignment in enumerate(parse_assignments(text)):
        assert all(source < index for source in assignment.sources)
        assert all(
            text[literal.start : literal.end] == literal.text
            for literal in assignment.literals
        )


def test_query_includes_all_fixed_pattern_matches(spark, sample_dir, tmp_path):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    rows += enumerate([*PATTERN_TEXTS, *SOURCES, None], start=-100)
    scanned = queries.secret_spans(
        spark, write_data_dir(tmp_path, documents=rows)
    ).collect()
    rows_by_id = {row.doc_id: row for row in scanned}
    for doc_id, text in rows:
        expected_spans = reference_spans(text or "")
        kinds = [span.split(":")[0] for span in expected_spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        assert rows_by_id[doc_id][1:5] == (*counts, sha256(",".join(expected_spans)))
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))
