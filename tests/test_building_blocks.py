"""Tests for ranking, running sum, skew join and graph operators against brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import ranking
from feedlens.operators.geolocation import IpRangeIndex
from feedlens.operators.graphs import connected_components, compute_pagerank
from feedlens.operators.lookups import Lookup
from feedlens.operators.sequences import with_running_sums_per_file
from feedlens.operators.skew import SALT_COLUMN, HotKeys, salted_join
from feedlens.settings import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from tests.odd_rows import make_ip_range_line
from tests.support import make_df, collect_rows, with_settings

# Key "hot" holds half of the rows.
SKEWED_FACT_ROWS = [
    ("hot" if n % 2 else [None, "a", "b", "c", "d"][n % 5], n) for n in range(60)
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    fact_df = make_df(
        spark, SKEWED_FACT_ROWS + [("rare", 0), ("hot", 1)], "key string, id int"
    )
    dim_rows = [("hot", 1), ("hot", 2), ("a", 3), ("rare", 4), (None, 5)]
    dim_df = make_df(spark, dim_rows, "key string, v int")
    assert collect_rows(
        salted_join(fact_df, dim_df, ["key"], ["id"], how)
    ) == collect_rows(fact_df.join(dim_df, "key", how))


def test_hot_key_is_salted_into_bounded_buckets(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    fact_df = spark.range(30_000).withColumn("key", key)
    with with_settings(spark, {ROWS_PER_SALT.key: "500"}):
        hot_keys = HotKeys(fact_df, ["key"])
    bucket_sizes = hot_keys.deal(fact_df, ["id"]).groupBy("key", SALT_COLUMN).count()
    assert len(hot_keys) == 1
    assert bucket_sizes.agg(F.max("count")).first()[0] < 600


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    narrow_df = spark.range(100)
    wide_df = narrow_df.withColumn("payload", F.array(F.repeat(F.lit("x"), 1000)))
    with with_settings(spark, {MAX_BROADCAST_BYTES.key: "50000"}):
        assert Lookup(narrow_df, ["id"], "narrow").is_small
        assert not Lookup(wide_df, ["id"], "wide").is_small


def test_rows_are_numbered_across_partitions(spark, at_both_sizes):
    values = random.Random(1).sample(range(10_000), 500)
    df = make_df(spark, [(value,) for value in values], "value int")
    numbered_df = ranking.number_rows(df, [F.desc("value")], "place")
    assert collect_rows(numbered_df.select("place", "value")) == [
        *enumerate(sorted(values)[::-1], start=1)
    ]


def test_duplicates_get_consecutive_row_numbers(spark, at_both_sizes):
    values = [7] * 100 + [n % 20 for n in range(50)]
    df = make_df(spark, [(value,) for value in values], "value int")
    numbered_df = ranking.number_rows_with_duplicates(df, ["value"], "place")
    assert collect_rows(numbered_df.select("place", "value")) == [
        *enumerate(sorted(values), start=1)
    ]


@pytest.mark.parametrize("limit", [1, 4, 1500])
def test_top_n_per_group(spark, as_if_large, limit):
    group_sizes = {"large": 2000, "small": 3}
    df = make_df(
        spark,
        [(key, n) for key in group_sizes for n in range(group_sizes[key])],
        "key string, n int",
    )
    top_df = ranking.top_n_per_group(df, ["key"], [F.desc("n")], limit, "rank")
    assert collect_rows(top_df) == sorted(
        (key, size - rank, rank)
        for key, size in group_sizes.items()
        for rank in range(1, min(size, limit) + 1)
    )


def test_running_sums_span_blocks_and_reset_per_file(spark, at_both_sizes):
    line_numbers = [-3, 0, 1, 2, 3, 50, 4095, 4096, 10**12]
    values = range(len(line_numbers))
    rows = [
        (file_id, line_no, n)
        for file_id in (1, 2)
        for line_no, n in zip(line_numbers, values)
    ]
    lines_df = make_df(spark, rows[::-1], "file_id int, line_no bigint, n int")
    summed_df = with_running_sums_per_file(lines_df, {"total": F.col("n")})
    assert [row[-1] for row in collect_rows(summed_df)] == [*accumulate(values)] * 2


def test_connected_components_of_chain_star_and_isolated_edges(spark):
    chain = [f"chain-{n}" for n in range(300)]
    edges = [*zip(chain, chain[1:]), *[("hub", f"leaf-{n}") for n in range(200)]]
    edges += [("x", "y"), ("y", "x"), ("x", "x"), ("alone", "alone")]
    labels = dict(
        collect_rows(connected_components(make_df(spark, edges, "a string, b string")))
    )
    assert sorted(Counter(labels.values()).values()) == [2, 201, 300]
    assert all(labels[a] == labels[b] for a, b in edges if a != b)


@pytest.mark.parametrize("steps", [1, 13])
def test_pagerank_matches_power_iteration(spark, steps):
    weights = np.array([[1.0, 0.5, 0], [0, 0.25, 2], [0, 0, 1], [0.75, 0, 0]])
    edges = [
        ("news", str(d), str(n), weights[d, n]) for d, n in zip(*weights.nonzero())
    ]
    clicks = make_df(
        spark, edges, "feed string, device_id string, newsid string, weight double"
    )
    adjacency = np.block([[np.zeros((4, 4)), weights], [weights.T, np.zeros((3, 3))]])
    ranks = np.full(7, 1 / 7)
    for _ in range(steps):
        ranks = 0.15 / 7 + 0.85 * adjacency @ (ranks / adjacency.sum(axis=0))
    assert [
        row[-1] for row in collect_rows(compute_pagerank(clicks, steps))
    ] == pytest.approx(ranks[4:])


def test_ip_lookup_resolves_random_overlapping_ranges(spark, at_both_sizes):
    rng = random.Random(2)
    starts = [rng.randrange(2 ** rng.choice([14, 24, 32])) for _ in range(150)]
    ranges = [
        (start, start + rng.randrange(2 ** rng.randrange(1, 32))) for start in starts
    ]
    ip_numbers = {
        n + offset for bounds in ranges for n in bounds for offset in (-1, 0, 1)
    }
    ip_numbers = sorted(ip_number for ip_number in ip_numbers if 0 <= ip_number < 2**32)
    lines = [
        (n, make_ip_range_line(start, end, city=n))
        for n, (start, end) in enumerate(ranges)
    ]
    range_index = IpRangeIndex(make_df(spark, lines, "line_no bigint, line string"))
    ip_rows = [(".".join(map(str, ip_number.to_bytes(4))),) for ip_number in ip_numbers]

    def get_expected_city(ip_number):
        matching = [
            (start, n)
            for n, (start, end) in enumerate(ranges)
            if start <= ip_number <= end
        ]
        return str(max(matching)[1]) if matching else None

    located_df = range_index.locate(
        make_df(spark, ip_rows, "ip string"), spread_by=["ip"]
    )
    assert collect_rows(located_df.select("ip_number", "city")) == [
        (n, get_expected_city(n)) for n in ip_numbers
    ]
