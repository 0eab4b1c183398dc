"""Parse assignments in source code and config files to trace literals to variable names.

A single lexer handles syntax common to Python, JavaScript, Go, Java, shell, JSON, YAML, INI and XML.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""
      (?<![\w\\])[rbfuRBFU]{0,2}(?P<fence>"{3}|'{3})
      (?P<fenced>(?s:\\.|(?!(?P=fence))[^\\])*+)(?P=fence)
    | (?<=:)[ \t]++[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)
      (?P<indented>[^\r\n]*+(?:(?:\r?\n)++(?P=indent)[^\r\n]*+)*+)
    | (?<![\w\\])[rbfuRBFU]{0,2}(?P<quote>["'`])
      (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | <(?P<element>[A-Za-z_][\w.-]*+)>(?=[^<\n]++</)
    | (?P<comparison>[=!<>]==?)
    | (?P<assign>:=|=>|=|:(?!//))
    | (?P<plus>\+(?!\w))
    | (?P<word>(?:\$\{\w++\}|[^\s"'`=:,;&<>()\[\]{}])++(?:==?(?=[ \t]*(?:\r?\n|\Z)))?)
    | (?P<other>[^\s\]]|\n)
    """,
    re.VERBOSE,
)
_REFERENCE_PATTERN = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
# Multiline strings: triple-quoted strings and YAML block scalars.
_MULTILINE_STRING_KINDS = ("fenced", "indented")
# Fields that hold a setting's name when its value follows in a separate "value" field.
_NAMING_FIELDS = ("name", "key")
# Type annotations that may appear between a variable and its value.
_STRING_TYPES = frozenset({"str", "string", "String", "bytes"})


class Token(NamedTuple):
    """A lexer token. For strings, the span and text exclude the quotes."""

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """An assignment of ``literals`` to ``name``; ``sources`` indexes earlier assignments it uses."""

    name: str
    literals: list[Token]
    sources: list[int]


def _tokens(text: str) -> Iterator[Token]:
    for match in _TOKEN_PATTERN.finditer(text):
        kind = match.lastgroup
        if kind == "element":
            yield Token("word", match[kind], *match.span(kind))
            kind = "assign"
        elif kind in _MULTILINE_STRING_KINDS:
            kind = "string"
        yield Token(kind, match[match.lastgroup], *match.span(match.lastgroup))


def _is_term(token: Token) -> bool:
    return token.kind in ("word", "string")


def _parse_target(lhs_tokens: list[Token]) -> str | None:
    """Return the target name from the tokens before an operator, skipping any type annotation."""
    if lhs_tokens[-1].kind == "word" and lhs_tokens[-1].text in _STRING_TYPES:
        lhs_tokens = [
            token for token in lhs_tokens[:-1] if token.text != ":"
        ] or lhs_tokens
    return lhs_tokens[-1].text if _is_term(lhs_tokens[-1]) else None


def _parse_terms(tokens: list[Token], index: int) -> Iterator[Token]:
    """Yield concatenated terms from ``index``, stopping at a call or subscript (not a constant)."""
    while _is_term(tokens[index]) and tokens[index + 1].text not in ("(", "["):
        yield tokens[index]
        if tokens[index + 1].kind == "plus":
            index += 2
        elif tokens[index].kind == tokens[index + 1].kind == "string":
            index += 1
        else:
            return


def _setting_name(field: Assignment) -> str | None:
    """Return the name that a field like ``name: DB_PASSWORD`` declares for the next ``value``."""
    is_name_field = field.name.lower() in _NAMING_FIELDS and len(field.literals) == 1
    return field.literals[0].text if is_name_field else None


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, resolving each reference to its latest assignment."""
    tokens = list(_tokens(text + "\n"))
    assignments: list[Assignment] = []
    latest_index: dict[str, int] = {}
    for index, token in enumerate(tokens[1:], start=1):
        if token.kind != "assign" or not (
            name := _parse_target(tokens[max(index - 3, 0) : index])
        ):
            continue
        if (
            name.lower() == "value"
            and assignments
            and (setting := _setting_name(assignments[-1]))
        ):
            name, assignments[-1] = setting, assignments[-1]._replace(literals=[])
        literals, sources = [], []
        for term in _parse_terms(tokens, index + 1):
            if term.kind == "word" and term.text in latest_index:
                sources.append(latest_index[term.text])
                continue
            references = [
                braced or bare for braced, bare in _REFERENCE_PATTERN.findall(term.text)
            ]
            sources += [
                latest_index[source] for source in references if source in latest_index
            ]
            if _REFERENCE_PATTERN.sub("", term.text):
                literals.append(term)
        latest_index[name.lstrip("$")] = len(assignments)
        assignments.append(Assignment(name, literals, sources))
    return assignments
