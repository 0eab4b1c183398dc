"""Tests for column expressions against plain Python reference implementations."""

import itertools
import json
import re
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import affinity, network, text, times
from feedlens.functions.json_objects import parse_json_object
from tests.support import evaluate_expression, make_df, collect_rows


def all_strings(alphabet, up_to):
    return [
        "".join(s)
        for n in range(up_to + 1)
        for s in itertools.product(alphabet, repeat=n)
    ]


def compute_wilson_bounds(spark, counts):
    df = make_df(spark, counts, "trials double, successes double")
    bounds = df.select(affinity.wilson_lower_bound(F.col("trials"), F.col("successes")))
    return [bound for (bound,) in collect_rows(bounds, ordered=True)]


def test_wilson_bound_matches_commons_math(spark):
    interval = spark._jvm.org.apache.commons.math3.stat.interval.WilsonScoreInterval()
    counts = [(n, k) for n in (1, 2, 3, 10, 57, 200) for k in range(1, n + 1)] + [
        (46_340, 1)
    ]
    expected = [interval.createInterval(n, k, 0.95).getLowerBound() for n, k in counts]
    assert compute_wilson_bounds(spark, counts) == pytest.approx(expected, rel=1e-12)


def test_wilson_bound_does_not_saturate(spark):
    affinity.register_sql_functions(spark)
    assert compute_wilson_bounds(spark, [(3e30, 1e30), (1e30, 1e30)]) == pytest.approx(
        [1 / 3, 1]
    )
    assert spark.sql("SELECT wilson(3e30, 1e30)").first()[0] == pytest.approx(1 / 3)


def test_wilson_bound_handles_counts_that_overflow_commons_math(spark):
    def compute_reference_bound(n, k):
        z, p = Decimal(affinity.Z_95), Decimal(k) / n
        margin = z * (p * (1 - p) / n + z * z / (4 * n * n)).sqrt()
        return float((p + z * z / (2 * n) - margin) / (1 + z * z / n))

    counts = [(2 * 10**9, 1), (10**13, 10**12)]
    expected = [compute_reference_bound(n, k) for n, k in counts]
    assert compute_wilson_bounds(spark, counts) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_wilson_bound_rounds_decayed_sums_up_to_integer_counts(spark):
    decayed_sums = [
        (9.2, 4.01),
        (10 + 1e-12, 5 + 1e-12),
        (10, 5 + 2e-9),
        (1, 3),
        (1e-30, 1e-30),
    ]
    integer_counts = [(10, 5), (10, 5), (10, 6), (3, 3), (1, 1)]
    assert compute_wilson_bounds(spark, decayed_sums) == compute_wilson_bounds(
        spark, integer_counts
    )


def test_wilson_bound_is_zero_without_successes_and_propagates_nulls(spark):
    assert compute_wilson_bounds(spark, [(3, 0), (0, 0), (None, 1), (1, None)]) == [
        0,
        0,
        None,
        None,
    ]


def test_wilson_sql_function_matches_column_expression(spark):
    counts = [(10, 5), (9.2, 4.01), (1, 3), (3, 0), (None, 1), (1, None)]
    affinity.register_sql_functions(spark)
    sql_result = make_df(spark, counts, "n double, k double").selectExpr("wilson(n, k)")
    assert [row[0] for row in sql_result.collect()] == pytest.approx(
        compute_wilson_bounds(spark, counts)
    )


def test_decay_rounds_age_up_to_whole_days(spark):
    day_ms = times.DAY_MS
    ages = [0, 1, day_ms, day_ms + 1, -day_ms + 1, -day_ms]
    weights = evaluate_expression(
        spark, lambda age: affinity.decayed_weight(-age, 0), ages, "bigint"
    )
    assert weights == pytest.approx([1, 0.99, 0.99, 0.99**2, 1, 1 / 0.99])


def test_word_splitting_matches_reference_for_all_short_strings(spark):
    def get_expected_words(line):
        words = line.split(" ")
        while line and words and words[-1] == "":
            words.pop()
        return words or None

    lines = all_strings("a \t", up_to=5)
    assert evaluate_expression(spark, text.words_of, lines) == [
        get_expected_words(line) for line in lines
    ]


def test_line_splitting_matches_reference_for_all_short_strings(spark):
    texts = all_strings("a\r\n\x85", up_to=5)
    expected = [
        [line.decode() for line in content.encode().splitlines()] for content in texts
    ]
    assert evaluate_expression(spark, text.lines_of, texts) == expected


def test_line_splitting_does_not_truncate_long_text(spark):
    content = "x" * 2_000_000 + "\n" * 100_000 + "last"
    assert evaluate_expression(
        spark, lambda value: F.size(text.lines_of(value)), [content]
    ) == [100_001]


@pytest.mark.parametrize(
    "separator", ["|", ".", ",{", "2019-02-01 ", "a+b", "\\E", "é", "_\n"]
)
def test_separators_are_matched_literally(spark, separator):
    joined = separator.join(["", "x", "", "y", ""])
    assert evaluate_expression(
        spark, lambda value: text.split_literal(value, separator), [joined]
    ) == [joined.split(separator)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(payloads=st.lists(st.binary(max_size=8), min_size=100, max_size=100))
def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark, payloads):
    expected = [payload.decode(errors="replace") for payload in payloads]
    assert evaluate_expression(spark, text.decode_utf8, payloads, "binary") == expected


def test_only_complete_json_objects_are_parsed(spark):
    # Mutate a synthetic line by truncating it at every position and by dropping or duplicating each character.
    line = '{"id":"a","tag":["x",null],"skip":{"k":[1,2.5]},"n":12,"last":"\\u00e9\\""}'
    positions = range(len(line) + 1)
    candidates = [
        line[:n] + suffix
        for n in positions
        for suffix in ("", line[n + 1 :], line[max(n - 1, 0) :])
    ]
    suffixes = [',"x":1', ',"closed":true} junk', ',"body":{"id":"evil"}']
    candidates += [
        line + suffix for suffix in suffixes + all_strings('{}[],"', up_to=3)
    ]
    candidates += ["null", "5", '""', "[]", f"[{line}]", f" {line} "]

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    schema = "id string, tag array<string>, n bigint, last string"
    accepted = evaluate_expression(
        spark, lambda value: parse_json_object(value, schema).isNotNull(), candidates
    )
    assert dict(zip(candidates, accepted)) == {
        line: is_json_object(line) for line in candidates
    }


def test_json_type_mismatch_nulls_only_affected_fields(spark):
    line = '{"tag":"no list","n":{"no":"number"},"id":"a"}'
    schema = "id string, tag array<string>, n bigint"
    assert evaluate_expression(
        spark, lambda value: parse_json_object(value, schema), [line]
    ) == [{"id": "a", "tag": None, "n": None}]


def test_json_object_or_array_in_string_field_parses_as_null(spark):
    values = ['{"k":1}', "[]", '"[]"', '"{\\"k\\":1}"', '""', "7"]
    lines = [f'{{"Id":"decoy","id":{value}}}' for value in values]
    ids = evaluate_expression(
        spark, lambda line: parse_json_object(line, "id string")["id"], lines
    )
    assert ids == [None, None, "[]", '{"k":1}', "", "7"]


def test_ipv4_parsing_validates_octet_format_and_range(spark):
    octets = all_strings("0123456789", up_to=3) + ["0000", "-1", "1 ", "1\n", "１"]
    expected = [
        (
            2**24 + 2 * 2**16 + 3 * 2**8 + int(octet)
            if re.fullmatch("[0-9]{1,3}", octet) and int(octet) < 256
            else None
        )
        for octet in octets
    ]
    assert (
        evaluate_expression(
            spark, network.ipv4_number, [f"1.2.3.{octet}" for octet in octets]
        )
        == expected
    )


def test_query_string_parsing_matches_reference_for_all_short_strings(spark):
    def get_expected_fields(query):
        pairs = [(pair + "=").split("=") for pair in query.split("&") if pair]
        return {pair[0]: pair[1] or None for pair in pairs}

    queries = all_strings("ab&=", up_to=6)
    parsed = evaluate_expression(spark, network.query_fields, queries)
    parsed_dicts = [
        {field["key"]: field["value"] for field in fields} for fields in parsed
    ]
    assert parsed_dicts == [*map(get_expected_fields, queries)]
    assert [len(fields) for fields in parsed] == [
        len(get_expected_fields(query)) for query in queries
    ]
    extracted_values = evaluate_expression(
        spark, lambda query: network.query_value(query, "a"), queries
    )
    assert extracted_values == [
        get_expected_fields(query).get("a") for query in queries
    ]


def test_utc_formatting_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2019, 3, 10, 2, 30, 0, 999_000)
    epoch_millis = [str(times.to_millis(dst_gap_time)), "0", "9999999999999", "null"]
    formatted = evaluate_expression(
        spark, lambda ms: times.format_utc(times.from_epoch_millis(ms)), epoch_millis
    )
    assert formatted == [
        "2019-03-10 02:30:00",
        "1970-01-01 00:00:00",
        "2286-11-20 17:46:39",
        None,
    ]


def test_invalid_compact_timestamps_parse_as_null(spark):
    candidates = [
        "20200229235959",
        "20190229000000",
        "20190201240000",
        "20190201000060",
        "2019020100",
    ]
    parsed = evaluate_expression(spark, times.parse_compact_time, candidates)
    assert parsed == [datetime(2020, 2, 29, 23, 59, 59), None, None, None, None]


def test_naive_datetimes_are_treated_as_utc():
    midnight_ms = 1_548_979_200_000
    assert times.to_millis(datetime(2019, 2, 1)) == midnight_ms
    assert (
        times.to_millis(datetime(2019, 2, 1, 8, tzinfo=timezone(timedelta(hours=8))))
        == midnight_ms
    )
    assert times.to_millis() == pytest.approx(
        datetime.now(UTC).timestamp() * 1000, abs=5000
    )
    assert times.format_partition_day(times.days_before(midnight_ms, 7)) == "20190125"
