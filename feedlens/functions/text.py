"""Helpers for splitting text into lines, words and fields, and for strict number parsing."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike with ``$``, a final newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def parse_unsigned_long(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint, or null if invalid.

    A plain cast would also accept surrounding whitespace and signs.
    """
    return F.when(
        matches_fully(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def parse_signed_long(text: Column, max_digits: int) -> Column:
    """Parse ``text`` like :func:`parse_unsigned_long`, allowing a leading plus or minus."""
    return F.when(
        matches_fully(text, f"[+-]?[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def split_literal(text: Column, separator: str) -> Column:
    """Split ``text`` on a literal separator, keeping empty fields."""
    return F.split(text, re.escape(separator))


def extract_second_field(text: Column, separator: str) -> Column:
    """Return the second delimited field, or null if ``text`` does not contain ``separator``.

    Uses a byte search because splitting on a multi-character separator compiles a regex per row.
    """
    first_two = F.substring_index(text, separator, 2)
    return F.when(text.contains(separator), F.substring_index(first_two, separator, -1))


def lines_of(text: Column) -> Column:
    """Split ``text`` into lines on LF, CRLF or CR. A trailing line break adds no empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"), 1)


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and each LF with a space."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def words_of(line: Column) -> Column:
    """Split ``line`` on single spaces, dropping trailing empty tokens.

    Leading or consecutive spaces produce empty tokens, and an empty line produces one. A line
    containing only spaces has no tokens and returns null.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), split_literal(trimmed, " "))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of ``text`` if present."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: for ASCII-only text, lower() gives the same result and is much faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing malformed sequences with U+FFFD instead of failing the job."""
    return F.make_valid_utf8(payload.cast("string"))
