"""Lexer tests for multiline values and values declared separately from their names."""

import pytest

from feedlens.llm.assignments import parse_assignments
from feedlens.llm.secret_scan import LITERAL, find_secrets
from tests.llm.support import with_clashing_columns

# Fake credentials for testing only.
PASSWORD = "q7Rz!x2Lm9#Vb4"
KEY_LINES = "Zk9x2QpL7wVb\n  T4nR8sYc1HdJ"
SOURCES = [
    (f'private_key = """{KEY_LINES}"""\nport = 1', "private_key", KEY_LINES),
    (f"secret = r'''it's {KEY_LINES}'''", "secret", f"it's {KEY_LINES}"),
    (f"private_key: |-\n  {KEY_LINES}\nport: 1", "private_key", KEY_LINES),
    (f"- name: DB_PASSWORD\n  value: '{PASSWORD}'", "DB_PASSWORD", PASSWORD),
    (
        f'<add key="Mail.Relay.Password" value="{PASSWORD}"/>',
        "Mail.Relay.Password",
        PASSWORD,
    ),
    (f"<name>db.password</name><value>{PASSWORD}</value>", "db.password", PASSWORD),
]
NON_SECRET_SOURCES = [
    f'description = """About the password.\n{KEY_LINES}"""',
    f"- name: BUILD_LABEL\n  value: '{PASSWORD}'\n# no secret",
    'secret = """' + "never closed\n" * 20_000,
]


@pytest.mark.parametrize(("source", "name", "literal"), SOURCES)
def test_pairs_literal_with_assignment_name(source, name, literal):
    pairs = [
        (assignment.name, token.text)
        for assignment in parse_assignments(source)
        for token in assignment.literals
    ]
    assert (name, literal) in pairs


def test_secret_scan_flags_only_sensitive_values(spark):
    texts = [source for source, _, _ in SOURCES] + NON_SECRET_SOURCES
    scan_results = sorted(
        find_secrets(with_clashing_columns(spark, list(enumerate(texts)))).collect()
    )
    flagged_literals = [
        [texts[doc_id][span.start : span.end] for span in spans if span.kind == LITERAL]
        for doc_id, spans in scan_results
    ]
    assert flagged_literals == [[literal] for _, _, literal in SOURCES] + [[]] * len(
        NON_SECRET_SOURCES
    )
