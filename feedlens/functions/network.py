"""Parsing of IPv4 addresses, URLs and query strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import (
    ascii_lower,
    matches_fully,
    extract_second_field,
    split_literal,
)

MAX_IPV4 = 2**32 - 1
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer, or null if invalid. Zero-padded octets are decimal."""
    number = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return F.when(matches_fully(address, rf"{_OCTET}(?:\.{_OCTET}){{3}}"), number)


def is_web_url(url: Column) -> Column:
    """Return whether ``url`` starts with http:// or https:// (case-sensitive)."""
    return url.startswith("http://") | url.startswith("https://")


def _url_segment(url: Column, index: int) -> Column:
    base_url = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.get(split_literal(base_url, "/"), index)


def url_host(url: Column) -> Column:
    """Extract the host, including any port. Only ASCII letters are lowercased, as in DNS."""
    return ascii_lower(_url_segment(url, 2))


def url_section(url: Column) -> Column:
    """Extract the first path segment, or an empty string if there is none."""
    return F.coalesce(_url_segment(url, 3), F.lit(""))


def query_fields(query: Column) -> Column:
    """Parse a query string into an array of (key, value) structs, deduplicated by key.

    The last occurrence of each key is kept. Values are truncated at a second "=" and are null if
    missing or empty.
    """
    reversed_params = F.reverse(F.array_remove(split_literal(query, "&"), ""))
    keys = F.transform(reversed_params, lambda param: F.substring_index(param, "=", 1))

    def build_field(key: Column) -> Column:
        param = F.element_at(reversed_params, F.array_position(keys, key).cast("int"))
        value = F.nullif(extract_second_field(param, "="), F.lit(""))
        return F.struct(key.alias("key"), value.alias("value"))

    return F.transform(F.array_distinct(keys), build_field)


def query_value(query: Column, key: str) -> Column:
    """Return the value of ``key`` as parsed by :func:`query_fields`, or null if it is missing."""
    # Pad each parameter with "==" so that every value, even a missing one, is terminated by "=".
    padded = F.replace(
        F.concat(F.lit("&"), query, F.lit("&")), F.lit("&"), F.lit("==&")
    )
    value = F.substring_index(F.substring_index(padded, f"&{key}=", -1), "=", 1)
    return F.nullif(value, F.lit(""))
