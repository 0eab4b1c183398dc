import math
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_digest

from feedlens.llm import queries
from feedlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import (
    to_multiset,
    uses_python_udf,
    sample_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/de/" + "x" * 50_000
# Each case is a URL with its expected host, path and matching production rule.
URL_PARSING_CASES = [
    (
        "https://Blog.Example.NET/en/1?x=/de/#y",
        "blog.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("http://net/", "net", "/", "net/"),
    ("http://planet/", "planet", "/", None),
    ("http://example.net?/en/", "example.net", "", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("x://É.org/fr/a://b\nc#d", "É.org", "/fr/a://b\nc", "org/fr/"),
    ("http://example.com" + LONG_PATH, "example.com", LONG_PATH, "example.com/de/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def char_ngrams(url, order):
    normalized = re.sub(
        "[0-9]", "0", re.sub("[^!-~]", "~", url.encode().lower().decode())
    )
    padded = " " * order + normalized + " "
    return [padded[start : start + order + 1] for start in range(len(padded) - order)]


def fit_witten_bell(urls, order):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in char_ngrams(url, order)):
        for size in range(order + 1):
            counts_by_context[ngram[order - size : order]][ngram[-1]] += 1

    def estimate_probability(ngram):
        smoothed = 1 / 60
        for size in range(order + 1):
            if counts := counts_by_context.get(ngram[order - size : order]):
                smoothed = (counts[ngram[-1]] + len(counts) * smoothed) / (
                    counts.total() + len(counts)
                )
        return smoothed

    return estimate_probability


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(URL_PARSING_CASES)]
    expected = [
        (page_id, *fields) for page_id, (_, *fields) in enumerate(URL_PARSING_CASES)
    ]
    rows += [rows[0], (None, URL_PARSING_CASES[1][0])]
    expected += [expected[0], (None, *URL_PARSING_CASES[1][1:])]
    result = classify_urls(
        with_clashing_columns(spark, rows, PAGE_SCHEMA), queries.URL_RULES
    )
    assert not uses_python_udf(result)
    classified = result.collect()
    assert to_multiset(row[:4] for row in classified) == to_multiset(expected)
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES} | {
        None: {ALLOW, BLOCK}
    }
    assert all(row.verdict in verdicts_by_rule[row.rule] for row in classified)


def test_classifies_unmatched_urls_by_similarity_to_matched_urls(spark, as_if_large):
    # These sites are fictional.
    urls = [f"https://library.test/books/chapter-{n}" for n in range(30)]
    urls += [f"http://casino.test/win-bonus-{n}?spin=free" for n in range(30)]
    urls += [
        "https://town-library.example/books/7",
        "http://casino.example/bonus?spin=free",
    ]
    rules = [Rule(ALLOW, "library.test"), Rule(BLOCK, "casino.test")]
    classified = classify_urls(
        with_clashing_columns(spark, enumerate(urls), PAGE_SCHEMA), rules
    )
    unmatched = classified.filter("rule is null").select("page_id", "verdict")
    assert to_multiset(unmatched) == to_multiset([(60, ALLOW), (61, BLOCK)])


def test_scores_match_reference_markov_models(spark, sample_dir):
    urls = dict(sample_rows(sample_dir, "pages", "page_id", "url"))
    classified = queries.url_verdicts(spark, sample_dir).collect()

    def fit_model(verdict):
        matched_urls = {
            urls[row.page_id]
            for row in classified
            if row.rule and row.verdict == verdict
        }
        hashes = {
            url: int.from_bytes(xxh64_digest(url.encode(), 42), signed=True)
            for url in matched_urls
        }
        return fit_witten_bell(
            [url for url in matched_urls if hashes[url] % 5], order=4
        )

    allow_model = fit_model(ALLOW)
    block_model = fit_model(BLOCK)
    assert len(classified) == len(urls)
    for row in classified:
        log_ratios = [
            math.log(allow_model(g) / block_model(g))
            for g in char_ngrams(urls[row.page_id] or "", 4)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-5)
    agrees_with_rule = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in classified
        if row.rule
    ]
    assert sum(agrees_with_rule) > 0.9 * len(agrees_with_rule)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.example/")]])
def test_allows_all_urls_when_none_match_a_rule(spark, rows):
    classified = classify_urls(with_clashing_columns(spark, rows, PAGE_SCHEMA), [])
    assert [row.verdict for row in classified.collect()] == [ALLOW] * len(rows)
