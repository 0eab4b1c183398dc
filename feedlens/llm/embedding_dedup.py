"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash
table buckets the vectors by several quantised Gaussian projections, and candidates within a bucket
are verified exactly. A pair is only verified in the first table where it collides, so links can be
counted without materializing the pairs.

Sending every vector to its bucket in every table would shuffle the input dozens of times. Instead,
compact sketches are shuffled first, and a full vector is only sent where its sketch has a match.

A very large cluster of near-duplicates would still need a quadratic number of comparisons. However,
vectors within half the threshold angle of a centroid (a "ball") are guaranteed to match each other,
so pairs within the same ball are not compared.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import buckets, sign_sketches
from feedlens.llm.arrays import mixed
from feedlens.llm.batches import Columns, to_list_array, to_matrix, map_partitions
from feedlens.operators.skew import salted_join
from feedlens.workspace import materialize, materialize_with_cleanup

_VECTOR_HASH_COLUMNS = ["hash_high", "hash_low"]
# Cell width, as a multiple of the maximum distance between matching vectors.
_CELL_WIDTH = 4.0
_MIN_RADIUS = 1e-3
# Approximate upper bound on false candidates per vector and table. Sketches are cheap to compare,
# whereas smaller buckets would require more tables.
_FALSE_CANDIDATES_PER_BUCKET = 256
# Fraction of the miss rate budget allocated to the sketch filter; the rest goes to the tables.
_SKETCH_MISS_FRACTION = 0.05
_PLACEMENT_COLUMNS = ["table", *buckets.TILE_KEY, "block", "ball"]
# Vectors and projections are rounded to multiples of this step. That makes their dot products
# exact, so every task computes the same cells for a vector.
_QUANTIZATION_STEP = 2.0**-20
# Size of the hash-based sample used to find centroids; a ball must contain at least 1% of it.
# Centroids are only an optimization: vectors outside all balls are still compared in tiles.
_CENTROID_SAMPLE_SIZE = 1000
_MIN_BALL_SIZE = 10
_NO_BALL = -1
_ROUNDING_MARGIN = 1e-9


def _collision_probability(width: float) -> float:
    """Return the per-projection collision probability, where ``width`` is cell width / distance."""
    correction = math.sqrt(2 / math.pi) / width * -math.expm1(-width * width / 2)
    return math.erf(width / math.sqrt(2)) - correction


@dataclass(frozen=True)
class StableHashes:
    """P-stable LSH with ``n_tables`` keys, each combining ``n_projections`` cells of ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def plan(
        cls, n_vectors: int, min_cosine: float, miss_rate: float
    ) -> "StableHashes":
        """Choose enough projections to limit false candidates, then tables to meet the miss rate."""
        width = _CELL_WIDTH * max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)
        false_collision_prob = _collision_probability(width / math.sqrt(2))
        n_buckets = max(n_vectors / _FALSE_CANDIDATES_PER_BUCKET, 2)
        n_projections = math.ceil(math.log(n_buckets) / -math.log(false_collision_prob))
        table_recall = _collision_probability(_CELL_WIDTH) ** n_projections
        return cls(
            width,
            n_projections,
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys per unit vector. Projections are seeded by dimensionality."""
        dimension = unit_vectors.shape[1]
        shape = (self.n_tables, self.n_projections)
        rng = np.random.default_rng([self.seed, dimension])
        directions = np.rint(
            rng.standard_normal((dimension, math.prod(shape))) / _QUANTIZATION_STEP
        )
        projections = (np.rint(unit_vectors / _QUANTIZATION_STEP) @ directions).reshape(
            -1, *shape
        )
        projections *= _QUANTIZATION_STEP**2 / self.width
        projections += rng.random(shape)
        cells = np.floor(projections, out=projections).astype(np.int64)
        multipliers, salts = (
            rng.integers(2**63, size=size) for size in (shape, self.n_tables)
        )
        return np.einsum("vtp,tp->vt", cells, multipliers) + salts


def _split_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            yield batch.filter(dimensions == dimension)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, scaled by powers of two to avoid over/underflow, and their norms."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors)
    return matrix / norms[:, None]


def _find_dense_centroids(nodes: DataFrame, min_cosine: float) -> list[np.ndarray]:
    """Return the unit centroid of each cluster with a significant fraction of distinct vectors."""
    sample = (
        nodes.orderBy(*_VECTOR_HASH_COLUMNS)
        .limit(_CENTROID_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
    )
    centroids = []
    for batch in _split_by_dimension(sample.combine_chunks().to_batches()):
        unit_vectors = _normalize_vectors(batch["vector"])
        is_similar = unit_vectors @ unit_vectors.T >= min_cosine
        while (cluster_sizes := is_similar.sum(axis=1)).max() >= _MIN_BALL_SIZE:
            members = np.flatnonzero(is_similar[cluster_sizes.argmax()])
            vector_sum = unit_vectors[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            is_similar[:, members] = False
    return centroids


def _assign_balls(
    unit_vectors: np.ndarray, centroids: list[np.ndarray], min_cosine: float
) -> np.ndarray:
    """Return the index of the first centroid within half the threshold angle of each vector."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    ball_ids = np.full(len(unit_vectors), _NO_BALL)
    for ball_id, centroid in enumerate(centroids):
        if len(centroid) == unit_vectors.shape[1]:
            ball_ids[
                (ball_ids == _NO_BALL) & (unit_vectors @ centroid >= half_angle_cosine)
            ] = ball_id
    return ball_ids


def _build_bucket_entries(hashed_nodes: DataFrame, has_balls: bool) -> DataFrame:
    """Return one row per node and table, marking each bucket's largest ball as probe-only."""
    exploded_keys = F.posexplode("keys").alias("table", "bucket")
    entries = hashed_nodes.select(
        "node", "ball", *sign_sketches.SKETCH_COLUMNS, exploded_keys
    )
    unassigned_entries = entries.filter(F.col("ball") == _NO_BALL).withColumn(
        "is_probe", F.lit(False)
    )
    if not has_balls:
        return unassigned_entries
    ball_entries = entries.filter(F.col("ball") != _NO_BALL)
    largest_balls = materialize(
        ball_entries.groupBy("bucket").agg(F.mode("ball").alias("largest")), "largest"
    )
    joined = salted_join(ball_entries, largest_balls, ["bucket"], ["node"])
    is_probe = (F.col("ball") == F.col("largest")).alias("is_probe")
    return unassigned_entries.union(
        materialize(joined.select(*entries.columns, is_probe), "ball-entries")
    )


def _link_within_balls(hashed_nodes: DataFrame) -> DataFrame:
    members = hashed_nodes.filter(F.col("ball") != _NO_BALL)
    ball_stats = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    n_links = F.col("size") - F.col("copies")
    return members.join(F.broadcast(ball_stats), "ball").select("node", "root", n_links)


def _filter_cross_ball_pairs(
    ball_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> buckets.Pairs:
    """Drop pairs within the same ball, which are already known to match."""
    needs_check = (ball_ids[left] == _NO_BALL) | (ball_ids[left] != ball_ids[right])
    return left[needs_check], right[needs_check]


def _group_by_sketch(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Group each tile's nodes by sketch similarity and yield the placements of non-singletons.

    A placement's ``bucket`` is replaced by a hash of its group's members, so the same group gets
    the same value in every table.
    """
    for tiles in buckets.rebatch_by_tile(batches):
        forest = buckets.SpanningForest(pa.array(np.arange(len(tiles))))
        ball_ids = tiles["ball"].to_numpy()
        sketches = [tiles[column].to_numpy() for column in sign_sketches.SKETCH_COLUMNS]
        for left_rows, right_rows in buckets.iter_candidate_pairs(tiles):
            is_close = (
                sign_sketches.hamming_distances(sketches, left_rows, right_rows)
                <= max_bits
            )
            forest.link(
                *_filter_cross_ball_pairs(
                    ball_ids, left_rows[is_close], right_rows[is_close]
                )
            )
        nodes = tiles["node"].to_numpy().view(np.uint64)
        roots = forest.roots
        group_hashes = np.zeros(len(tiles), np.uint64)
        np.add.at(group_hashes, roots, mixed(mixed(nodes, ~nodes), nodes))
        placements = {
            name: tiles[name].to_numpy() for name in ["node", *_PLACEMENT_COLUMNS]
        }
        placements["bucket"] = group_hashes.view(np.int64)[roots]
        has_candidates = np.bincount(roots)[roots] > 1
        yield [column[has_candidates] for column in placements.values()]


def _plan_placements(entries: DataFrame, max_bits: int, block_size: int) -> DataFrame:
    """Return the placements (``seats``) that each ``node``'s vector must be shuffled to.

    A group that recurs in a later table is dropped there, since it contains no first collisions.
    """
    tiles = buckets.in_tile_order(buckets.assign_tiles(entries, block_size))
    schema = tiles.select("node", *_PLACEMENT_COLUMNS).schema.toNullable().toDDL()
    return (
        map_partitions(tiles, partial(_group_by_sketch, max_bits), schema)
        .repartition("node")
        .groupBy("node", "bucket")
        .agg(F.min(F.struct(*_PLACEMENT_COLUMNS)).alias("seat"))
        .groupBy("node")
        .agg(F.collect_list("seat").alias("seats"))
    )


def _filter_first_collisions(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, table_ids: np.ndarray
) -> buckets.Pairs:
    """Keep the pairs whose first collision is in the table given by ``table_ids``."""
    is_first = (keys[left] == keys[right]).argmax(axis=1) == table_ids
    return left[is_first], right[is_first]


def _verify_candidates(
    hashes: StableHashes, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Verify candidates by exact cosine and yield each linked node, its root and its link count."""
    for tiles in _split_by_dimension(buckets.rebatch_by_tile(batches)):
        forest = buckets.SpanningForest(tiles["node"])
        table_ids = tiles["table"].to_numpy()
        vectors, norms = _rescale_vectors(tiles["vector"].take(forest.first_rows))
        keys = hashes.keys(vectors / norms[:, None])
        copy_counts = tiles["copies"].to_numpy()[forest.first_rows]
        ball_ids = tiles["ball"].to_numpy()
        link_counts = np.zeros(len(copy_counts), np.int64)
        for pairs in buckets.iter_candidate_pairs(tiles):
            left_rows, right_rows = _filter_cross_ball_pairs(ball_ids, *pairs)
            endpoints = forest.of_row[left_rows], forest.of_row[right_rows]
            left, right = _filter_first_collisions(
                keys, *endpoints, table_ids[left_rows]
            )
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= min_cosine
            left, right = left[is_match], right[is_match]
            forest.link(left, right)
            np.add.at(link_counts, np.r_[left, right], copy_counts[np.r_[right, left]])
        yield forest.nodes[link_counts > 0], forest.roots[link_counts > 0], link_counts[
            link_counts > 0
        ]


def _build_similarity_edges(
    nodes: DataFrame, min_cosine: float, miss_rate: float, block_size: int
) -> DataFrame:
    """Return forest edges (``a``, ``b``); ``links`` sums to ``a``'s link count with other nodes."""
    hashes = StableHashes.plan(
        nodes.count(), min_cosine, miss_rate * (1 - _SKETCH_MISS_FRACTION)
    )
    max_bits = sign_sketches.hamming_threshold(
        min_cosine, miss_rate * _SKETCH_MISS_FRACTION
    )
    centroids = _find_dense_centroids(nodes, min_cosine)
    vectors = nodes.select("node", "vector", "copies")

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            ball_ids = _assign_balls(unit_vectors, centroids, min_cosine)
            keys = to_list_array(hashes.keys(unit_vectors))
            yield batch["node"], batch[
                "copies"
            ], ball_ids, keys, *sign_sketches.compute_sketches(unit_vectors)

    schema = "node long, copies long, ball int, keys array<long>, sketch_high long, sketch_low long"
    hashed_nodes = materialize(
        map_partitions(vectors, hash_vectors, schema), "bucket-keys"
    )
    placements = _plan_placements(
        _build_bucket_entries(hashed_nodes, bool(centroids)), max_bits, block_size
    )
    tiles = placements.join(vectors, "node").select(*vectors.columns, F.inline("seats"))
    verify = partial(_verify_candidates, hashes, min_cosine)
    verified_edges = map_partitions(
        buckets.in_tile_order(tiles), verify, "a long, b long, links long"
    )
    return materialize(verified_edges.union(_link_within_balls(hashed_nodes)), "links")


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and the vector's hash, with a null vector for invalid rows."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    vector = F.when(is_valid & F.col("vec_id").isNotNull(), F.col("embedding"))
    return embeddings.select("vec_id", vector.alias("vector")).withColumns(
        {"hash_high": F.xxhash64("vector"), "hash_low": F.xxhash64(F.lit(1), "vector")}
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 0.002,
    block_size: int = 1024,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate`` regardless of input size. More similar pairs are missed far less often, and
    identical vectors are never missed.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest id in its connected component) and ``kept``. Duplicate rows are
    linked like any identical vectors. Vectors that are null, empty or zero, contain a null or
    non-finite element, or have a null id are never linked, nor are vectors of different dimensions.
    Other columns are ignored, and empty input produces empty output.
    """

    def build() -> DataFrame:
        vectors = _prepare_vectors(embeddings)
        distinct_vectors = (
            vectors.filter(F.col("vector").isNotNull())
            .groupBy(*_VECTOR_HASH_COLUMNS, "vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = materialize(distinct_vectors, "distinct-vectors")
        edges = _build_similarity_edges(nodes, min_cosine, miss_rate, block_size)
        link_counts = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        n_links = F.zeroifnull("links") + F.col("copies") - 1
        components = (
            buckets.with_component_ids(nodes, edges.select("a", "b"))
            .join(link_counts, "node", "left")
            .select(*_VECTOR_HASH_COLUMNS, n_links.alias("n_links"), "component_id")
            .filter(F.col("n_links") > 0)
        )
        component_id = F.coalesce("component_id", "vec_id").cast("bigint")
        components = materialize(components, "vector-classes")
        return salted_join(
            vectors, components, _VECTOR_HASH_COLUMNS, ["vec_id"], "left"
        ).select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_with_cleanup(embeddings.sparkSession, build, "vector-groups")
