"""Lookalike devices: approximate nearest neighbours by cosine similarity of click weights.

Popular tags make most devices overlap, so comparing all pairs, or even all pairs that share a tag,
is infeasible. The search uses locality-sensitive hashing (LSH) instead. Each hash table
(``line_up``) sorts the devices so that similar ones are close together, and is split into
fixed-size blocks that are searched exhaustively. The cost is linear in the number of devices.
Reported similarities are exact; a true neighbour is missed only if the pair shares no block in any
table. Recall is measured against the exact neighbours of a small sample of probe devices, and hash
tables are added until it reaches the target.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.affinity import score_sort_key
from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import number_rows, top_n_per_group
from feedlens.workspace import materialize, materialize_with_cleanup

_NEIGHBOURS_SCHEMA = "device_id string, neighbour_id string, similarity double"
_SIGNATURE_LENGTH = 3
# The probability that a feature comes first in a signature scales with its weight to this power.
_SAMPLING_POWER = 3
_FEATURES_PER_PRODUCT = 4096
_FLOAT_TOLERANCE = 1e-12
_INITIAL_HASH_TABLES = 4
_MAX_HASH_TABLES = 512

# Pickle this module by value so that executors can run the block search without this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Build one row per device with its ``features`` and their L2-normalized ``weights``."""
    weight = F.col("click_weight")
    vectors = weights.groupBy("device_id").agg(
        F.collect_list(F.struct("feature", weight)).alias("entries"),
        F.sqrt(F.sum(weight * weight)).alias("length"),
    )
    return vectors.select(
        "device_id",
        F.col("entries.feature").alias("features"),
        F.transform("entries.click_weight", lambda x: x / F.col("length")).alias(
            "weights"
        ),
    )


def _assign_blocks(vectors: DataFrame, table_ids: range, block_size: int) -> DataFrame:
    """Assign each device its ``blocks``, one per hash table.

    Each table is sorted by weighted MinHash signature. Every feature hashes to an exponential
    variate shared by all devices, which is then scaled down by the device's weight for the feature.
    """

    def hash_feature(feature: Column, weight: Column) -> Column:
        uniform = (F.pmod(F.xxhash64("line_up", feature), 2**52) + 0.5) / 2**52
        weighted_hash = F.try_divide(-F.log(uniform), F.pow(weight, _SAMPLING_POWER))
        return F.struct(weighted_hash.alias("wait"), feature.alias("feature"))

    hashes = F.sort_array(F.zip_with("features", "weights", hash_feature))
    signatures = vectors.withColumn(
        "line_up", F.explode(F.lit(list(table_ids)))
    ).select(
        "line_up",
        F.slice(hashes, 1, _SIGNATURE_LENGTH)["feature"].alias("signature"),
        "device_id",
    )
    signatures = materialize(signatures, "signatures")
    order_by = ["line_up", "signature", F.xxhash64("line_up", "device_id"), "device_id"]
    return (
        number_rows(signatures, order_by, "place")
        .groupBy("device_id")
        .agg(F.collect_set(F.ceil(F.col("place") / block_size)).alias("blocks"))
    )


def _cosine_similarity_matrix(block: pa.Table) -> np.ndarray:
    """Compute a block's pairwise dot products, using only features shared by multiple devices."""
    features = block["features"].combine_chunks()
    rows = pc.list_parent_indices(features).to_numpy()
    columns = pc.dictionary_encode(features.flatten()).indices.to_numpy()
    weights = block["weights"].combine_chunks().flatten().to_numpy()
    is_shared = np.bincount(columns)[columns] > 1
    rows = rows[is_shared]
    weights = weights[is_shared]
    shared_features, columns = np.unique(columns[is_shared], return_inverse=True)
    cosines = np.zeros((block.num_rows, block.num_rows))
    for start in range(0, len(shared_features), _FEATURES_PER_PRODUCT):
        width = min(_FEATURES_PER_PRODUCT, len(shared_features) - start)
        in_chunk = (columns >= start) & (columns < start + width)
        dense = np.zeros((block.num_rows, width))
        dense[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        cosines += dense @ dense.T
    return cosines


def _search_block(block: pa.Table, k: int, min_similarity: float) -> pa.Table:
    cosines = np.minimum(_cosine_similarity_matrix(block), 1.0)
    np.fill_diagonal(cosines, -np.inf)
    effective_k = min(k, block.num_rows)
    nearest = np.argpartition(-cosines, effective_k - 1, axis=1)[:, :effective_k]
    similarities = np.take_along_axis(cosines, nearest, axis=1)
    rows, columns = np.nonzero(similarities >= min_similarity - _FLOAT_TOLERANCE)
    return pa.table(
        {
            "device_id": block["device_id"].take(rows),
            "neighbour_id": block["device_id"].take(nearest[rows, columns]),
            "similarity": np.maximum(similarities[rows, columns], min_similarity),
        }
    )


def _select_nearest_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("device_id", "neighbour_id").agg(
        F.max("similarity").alias("similarity")
    )
    order_by = [score_sort_key(F.col("similarity")).desc(), "neighbour_id"]
    return top_n_per_group(deduplicated, ["device_id"], order_by, k, "rank").drop(
        "rank"
    )


def _compute_exact_similarities(probes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each probe's cosine similarity to every other device that shares a feature.

    ``probes`` is expected to be a fixed-size sample.
    """

    def explode_vectors(df: DataFrame, id_col: str, weight_col: str) -> DataFrame:
        entries = F.inline(F.arrays_zip("features", "weights")).alias(
            "feature", weight_col
        )
        return df.select(F.col("device_id").alias(id_col), entries)

    return (
        Lookup(
            explode_vectors(probes, "device_id", "own"), ["feature"], "probe-weights"
        )
        .join(
            explode_vectors(vectors, "neighbour_id", "other"),
            spread_by=["neighbour_id"],
        )
        .filter(F.col("device_id") != F.col("neighbour_id"))
        .groupBy("device_id", "neighbour_id")
        .agg(F.sum(F.col("own") * F.col("other")).alias("similarity"))
    )


def _sum_similarities(pairs: DataFrame) -> float:
    return pairs.agg(F.sum("similarity")).first()[0] or 0.0


def find_lookalikes(
    weights: DataFrame,
    k: int = 10,
    min_similarity: float = 0.5,
    min_recall: float = 0.9,
    num_probes: int = 200,
    block_size: int = 512,
) -> DataFrame:
    """Find up to ``k`` neighbours per device, as ``neighbour_id`` and cosine ``similarity``.

    ``weights`` has a positive ``click_weight`` per ``device_id`` and ``feature``. The number of
    hash tables doubles until recall reaches ``min_recall`` on a hash-based sample of ``num_probes``
    devices. Recall is the total similarity of the retrieved neighbours divided by that of the exact
    neighbours. Raises ``RuntimeError`` rather than returning results below the target.
    """

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block.sort_by("device_id"), k, min_similarity)

    def refine(pairs: DataFrame | None, table_ids: range) -> DataFrame:
        new_pairs = (
            vectors.join(_assign_blocks(vectors, table_ids, block_size), "device_id")
            .select(
                "device_id", "features", "weights", F.explode("blocks").alias("block")
            )
            .groupBy("block")
            .applyInArrow(search, _NEIGHBOURS_SCHEMA)
        )
        return _select_nearest_neighbours(
            new_pairs if pairs is None else new_pairs.unionByName(pairs), k
        )

    vectors = materialize(_build_unit_vectors(weights), "unit-vectors")
    probes = materialize(
        vectors.orderBy(F.xxhash64("device_id")).limit(num_probes), "probes"
    )
    exact_pairs = _compute_exact_similarities(probes, vectors).filter(
        F.col("similarity") >= min_similarity
    )
    target_sum = min_recall * _sum_similarities(
        _select_nearest_neighbours(exact_pairs, k)
    )
    pairs, table_ids = None, range(_INITIAL_HASH_TABLES)
    while table_ids.stop <= _MAX_HASH_TABLES:
        pairs = materialize_with_cleanup(
            weights.sparkSession, partial(refine, pairs, table_ids), "found"
        )
        if _sum_similarities(
            pairs.join(probes, "device_id", "left_semi")
        ) >= target_sum * (1 - _FLOAT_TOLERANCE):
            return pairs
        table_ids = range(table_ids.stop, 2 * table_ids.stop)
    raise RuntimeError(
        f"{_MAX_HASH_TABLES} line-ups miss too many neighbours; raise block_size"
    )
