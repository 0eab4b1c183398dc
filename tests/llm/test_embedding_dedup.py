import math

import numpy as np
import pytest

from feedlens.llm import queries, sign_sketches
from feedlens.llm.embedding_dedup import StableHashes, find_near_duplicate_vectors
from tests.llm.support import (
    to_multiset,
    connected_component_ids,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random one with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("n_vectors", [100, 1_000_000])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    hashes = StableHashes.plan(n_vectors, min_cosine=0.95, miss_rate=0.002)
    collisions = hashes.keys(vectors) == hashes.keys(
        make_vectors_at_cosine(vectors, 0.95, rng)
    )
    assert collisions.any(axis=1).mean() >= 0.99
    assert (hashes.keys(vectors[:1]) == hashes.keys(vectors)[0]).all()


@pytest.mark.parametrize("cosine", [0.9, 0.95, 1.0])
def test_sketch_filter_accepts_similar_and_rejects_unrelated_pairs(cosine):
    rng, count = np.random.default_rng(0), 20_000
    vectors = l2_normalize(rng.standard_normal((count, 64)))
    sketches = sign_sketches.compute_sketches(
        np.vstack([vectors, make_vectors_at_cosine(vectors, cosine, rng)])
    )
    indices = np.arange(count)
    max_distance = sign_sketches.hamming_threshold(cosine, miss_rate=1e-4)
    assert (
        sign_sketches.hamming_distances(sketches, indices, indices + count)
        > max_distance
    ).mean() <= 3e-4
    assert (
        sign_sketches.hamming_distances(sketches, indices, np.roll(indices, 1))
        <= max_distance
    ).mean() <= 1e-3


def test_neighbor_counts_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((120, 32)))
    # Build a cluster with a dense core and additional points outside the core's radius.
    core = make_vectors_at_cosine(np.tile(base_vectors[0], (60, 1)), 0.995, rng)
    cluster = np.vstack([core, make_vectors_at_cosine(core[:30], 0.98, rng)])
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    above_threshold = make_vectors_at_cosine(base_vectors[10:40], 0.951, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[40:70], 0.949, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:5],
            *chain,
            7 * above_threshold,
            below_threshold,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = connected_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    embeddings = with_clashing_columns(spark, zip(ids, vectors.tolist()), VECTOR_SCHEMA)
    assert to_multiset(
        find_near_duplicate_vectors(embeddings, block_size=16)
    ) == to_multiset(expected)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicates = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
    ]
    singletons = [
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (32, [1.0] * 5000),
    ]
    rows = [*enumerate(invalid_vectors), *singletons]
    actual = find_near_duplicate_vectors(
        with_clashing_columns(spark, rows + duplicates, VECTOR_SCHEMA)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("precision", ["float", "double"])
def test_query_supports_float_and_double_embeddings(spark, tmp_path, precision):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    embeddings = spark.createDataFrame(
        rows, f"vec_id int, embedding array<{precision}>"
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.embedding_groups(spark, str(tmp_path))
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            with_clashing_columns(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )
