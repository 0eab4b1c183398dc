"""SimHash near-duplicate detection, using an exact Hamming distance search over fingerprints."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm import buckets
from feedlens.llm.batches import (
    Columns,
    select_id_and_bytes,
    map_batches,
    map_partitions,
)
from feedlens.llm.pigeonhole import FINGERPRINT_BITS, BitPartition, plan_partitions
from feedlens.operators.lookups import Lookup
from feedlens.operators.skew import salted_join
from feedlens.workspace import materialize, materialize_with_cleanup

_HASH_SEED = 42
_EDGE_SCHEMA = "a bigint, b bigint"


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the text's 64-bit SimHash ``fingerprint`` as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles. Words are split
    on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return batch["doc_id"], [
            _compute_fingerprint(text, shingle_words) for text in texts
        ]

    return map_batches(
        select_id_and_bytes(documents),
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
    )


def _build_bucket_entries(
    nodes: DataFrame, partitions: list[BitPartition]
) -> DataFrame:
    """Assign each fingerprint one bucket per bit partition, plus probes within the threshold.

    Probes only go from a higher bucket key to a lower one, so a pair from two neighbouring buckets
    is compared once.
    """
    mask_flip_pairs = [
        (partition.mask, flip) for partition in partitions for flip in partition.flips()
    ]
    masks, flips = map(F.lit, np.array(mask_flip_pairs, np.uint64).view(np.int64).T)
    base_key = F.col("node").bitwiseAND(F.col("mask"))
    probe_key = base_key.bitwiseXOR(F.col("flip"))
    return (
        nodes.select(
            "node", F.inline(F.arrays_zip(masks.alias("mask"), flips.alias("flip")))
        )
        .filter(probe_key <= base_key)
        .select(
            "node",
            F.xxhash64("mask", probe_key).alias("bucket"),
            (probe_key < base_key).alias("is_probe"),
        )
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in buckets.rebatch_by_tile(batches):
        forest = buckets.SpanningForest(tiles["node"])
        bits = tiles["node"].to_numpy().view(np.uint64)
        for left, right in buckets.iter_candidate_pairs(tiles):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            forest.link(forest.of_row[left[is_match]], forest.of_row[right[is_match]])
        yield forest.edges()


def _link_neighbours(max_distance: int, reach: int, batch: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the matches between rows fewer than ``reach`` positions apart."""
    forest = buckets.SpanningForest(batch["node"])
    bits = batch["node"].to_numpy().view(np.uint64)
    for offset in range(1, min(reach, len(bits))):
        left = np.flatnonzero(
            np.bitwise_count(bits[:-offset] ^ bits[offset:]) <= max_distance
        )
        forest.link(forest.of_row[left], forest.of_row[left + offset])
    return forest.edges()


def _build_spanning_edges(
    entries: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all in-bucket matches.

    A large near-duplicate group creates hot buckets, where comparing all pairs would be quadratic.
    These buckets are sorted first, and a linear pass over nearby rows connects most of the group.
    Only fingerprints outside the largest component are then compared with the whole bucket.
    """
    sizes = buckets.bucket_sizes(entries)
    is_hot = F.col("residents") > block_size
    tiles = buckets.assign_tiles(entries, block_size, sizes.filter(~is_hot))
    forests = []
    if not sizes.filter(is_hot).isEmpty():
        hot_buckets = Lookup(sizes.filter(is_hot), ["bucket"], "crowded-buckets")
        hot_entries = materialize(
            hot_buckets.join(entries, ["node"], "left_semi"), "crowded-entries"
        )
        link = partial(_link_neighbours, max_distance, block_size)
        hot_edges = materialize(
            map_batches(hot_entries.orderBy("bucket", "node"), link, _EDGE_SCHEMA),
            "bulk",
        )
        hot_tiles = buckets.assign_tiles(
            buckets.mark_largest_component_as_probes(hot_entries, hot_edges), block_size
        )
        tiles = tiles.unionByName(hot_tiles)
        forests = [hot_edges]
    verify = partial(_verify_candidates, max_distance)
    forests.append(map_partitions(buckets.in_tile_order(tiles), verify, _EDGE_SCHEMA))
    return reduce(DataFrame.union, forests)


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Add ``component_id``, the group's smallest id, to each (``doc_id``, ``fingerprint``) row.

    Fingerprints are deduplicated before the search. Rows with a null id are excluded from matching
    and get a null ``component_id``.
    """

    def build_groups() -> DataFrame:
        node = F.when(F.col("doc_id").isNotNull(), F.col("fingerprint")).alias("node")
        fingerprints = materialize(
            df.select("doc_id", "fingerprint"), "fingerprints"
        ).select("*", node)
        distinct = (
            fingerprints.dropna().groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        nodes = materialize(distinct, "distinct-fingerprints")
        entries = _build_bucket_entries(nodes, plan_partitions(nodes, max_distance))
        edges = _build_spanning_edges(entries, max_distance, block_size)
        components = materialize(
            buckets.with_component_ids(nodes, edges), "fingerprint-classes"
        )
        grouped = salted_join(fingerprints, components, ["node"], ["doc_id"], "left")
        return grouped.select("doc_id", "fingerprint", "component_id")

    return materialize_with_cleanup(df.sparkSession, build_groups, "simhash-groups")


def find_near_duplicate_texts(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` (see
    :func:`compute_fingerprints`) and ``component_id``, the smallest id in the connected component.
    Null and empty texts are matched like any others, and long texts are never truncated. Rows with
    a null id match nothing and have a null component. Other columns are ignored, and empty input
    gives empty output.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )
