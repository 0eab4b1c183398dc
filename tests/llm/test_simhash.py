import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedlens.llm import buckets, queries
from feedlens.llm.pigeonhole import allocate_thresholds, group_correlated_bits
from feedlens.llm.simhash import group_fingerprints, find_near_duplicate_texts
from feedlens.settings import MAX_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    connected_component_ids,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_CONF, make_df, with_settings, write_data_dir


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(ids, fingerprints, max_distance):
    pairs = combinations(
        [index for index, doc_id in enumerate(ids) if doc_id is not None], 2
    )
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in pairs
    }
    return connected_component_ids(
        ids, [pair for pair in distances if distances[pair] <= max_distance]
    )


def test_correlated_bits_share_a_partition():
    sources = np.random.default_rng(0).integers(2, size=(500, 3))
    bits = np.column_stack([np.tile(sources, 4), np.ones(500)])
    groups = group_correlated_bits(bits.T @ bits, 3)
    assert sorted(map(sorted, groups)) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


@pytest.mark.parametrize("seed", range(5))
def test_thresholds_minimize_cost_with_full_recall(seed):
    costs = np.random.default_rng(seed).exponential(size=(4, 5)).cumsum(axis=1).tolist()
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=4)
        if sum(allocation) + 4 > 4
    ]
    optimal = min(
        feasible,
        key=lambda allocation: sum(c[t] for c, t in zip(costs, allocation) if t >= 0),
    )
    assert allocate_thresholds(costs, 4) == optimal


@pytest.mark.parametrize(
    ("max_distance", "session_settings"), [(4, LARGE_SCALE_CONF), (2, {})]
)
def test_groups_match_brute_force(spark, max_distance, session_settings):
    rng = random.Random(max_distance)

    def flip_bits(fingerprint, count):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))

    originals = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = [
        flip_bits(original, max_distance + n % 2)
        for n, original in enumerate(originals)
    ]
    dense_cluster = [flip_bits(originals[0], rng.randrange(7)) for _ in range(200)]
    chain = [(1 << max_distance * step) - 1 for step in range(64 // max_distance + 1)]
    fingerprints = originals + boundary_cases + dense_cluster + chain
    ids = rng.sample(range(10**6), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, list(zip(ids, signed)), "doc_id bigint, fingerprint bigint")
    with with_settings(spark, session_settings):
        actual = to_multiset(group_fingerprints(df, max_distance, block_size=8))
    assert actual == to_multiset(
        zip(ids, signed, reference_components(ids, fingerprints, max_distance))
    )


def test_groups_dense_cluster_exactly_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(0)
    bit_weights = rng.normal(size=64) * 30 + rng.normal(size=(3000, 64)) * 4
    fingerprints = np.unique(np.packbits(bit_weights > 0, axis=1).view(np.uint64))
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    tile_row_counts = []
    in_tile_order = buckets.in_tile_order

    def spy_in_tile_order(tiles):
        tile_row_counts.append(tiles.count())
        return in_tile_order(tiles)

    monkeypatch.setattr(buckets, "in_tile_order", spy_in_tile_order)
    rows = list(enumerate(fingerprints.view(np.int64).tolist()))
    result = group_fingerprints(
        make_df(spark, rows, "doc_id long, fingerprint long"), block_size=16
    )
    assert to_multiset(result.select("doc_id", "component_id")) == to_multiset(
        enumerate(labels.tolist())
    )
    assert sum(tile_row_counts) < 8 * len(fingerprints)


def test_buckets_and_fingerprints_are_not_broadcast(spark, plans_behind):
    originals = [random.Random(n).getrandbits(63) for n in range(200)]
    fingerprints = originals + [original ^ 1 for original in originals]
    df = make_df(
        spark, list(enumerate(fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    with with_settings(spark, {MAX_BROADCAST_BYTES.key: "0"}):
        result = group_fingerprints(df).select("doc_id", "component_id")
        assert "BroadcastExchange" not in plans_behind(result)
    assert to_multiset(result) == to_multiset((n, n % 200) for n in range(400))


def test_only_largest_component_in_bucket_skips_internal_comparisons(spark):
    few_probes = [(1, node, node == 5) for node in range(1, 7)]
    mostly_probes = [(2, node, node != 7) for node in range(7, 11)]
    entries = make_df(
        spark, few_probes + mostly_probes, "bucket long, node long, is_probe boolean"
    )
    edges = make_df(spark, [(1, 2), (2, 3), (4, 5)], "a long, b long")
    expected = [(1, node, node <= 3) for node in range(1, 7)] + mostly_probes
    assert to_multiset(
        buckets.mark_largest_component_as_probes(entries, edges)
    ) == to_multiset(expected)


def test_query_matches_brute_force(spark, tmp_path):
    texts = [random_text(900, "original") + f" ending {n}" for n in range(6)]
    texts += [
        "One two",
        "ONE\ttwo ",
        "a b c d e",
        "É b c d",
        "é b c d",
        "a b a b a b a b",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    ids = [n for n, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    hex_fingerprints = [f"{fingerprint:016x}" for fingerprint in fingerprints]
    result = queries.simhash_groups(spark, write_data_dir(tmp_path, documents=rows))
    assert to_multiset(result) == to_multiset(
        zip(ids, hex_fingerprints, reference_components(ids, fingerprints, 4))
    )


def test_handles_empty_input_with_clashing_columns(spark):
    assert find_near_duplicate_texts(with_clashing_columns(spark, [])).collect() == []
