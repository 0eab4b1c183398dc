"""Pairwise comparison within hash buckets of any size, without materializing all pairs.

Each bucket is split into blocks of bounded size, and each pair of blocks forms a tile that can be
processed independently. A task compares the pairs in its tiles and returns only a spanning forest
of the matches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.arrays import find_equal_runs, expand_ranges
from feedlens.llm.batches import Columns
from feedlens.operators.graphs import connected_components
from feedlens.operators.lookups import Lookup
from feedlens.operators.skew import salted_join
from feedlens.workspace import materialize

TILE_KEY = ["bucket", "low_block", "high_block"]
_PAIR_BATCH_SIZE = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


def bucket_sizes(entries: DataFrame) -> DataFrame:
    """Count ``residents`` and ``probes`` in each ``bucket`` with at least one candidate pair."""
    is_probe = F.col("is_probe")
    residents = F.col("residents")
    probes = F.col("probes")
    sizes_df = (
        entries.groupBy("bucket")
        .agg(
            F.count_if(~is_probe).alias("residents"),
            F.count_if(is_probe).alias("probes"),
        )
        .filter((residents > 0) & (residents + probes > 1))
    )
    return materialize(sizes_df, "bucket-sizes")


def assign_tiles(
    entries: DataFrame, block_size: int, sizes_df: DataFrame | None = None
) -> DataFrame:
    """Assign each entry (``bucket``, ``node``, ``is_probe``) a ``block`` and emit a row per tile.

    Residents (non-probe entries) are paired with every other entry in their bucket; probes are
    paired only with residents. Entries with no candidate pair are dropped. If ``sizes_df`` holds a
    subset of :func:`bucket_sizes`, only those buckets are tiled.
    """
    is_probe = F.col("is_probe")
    residents = F.col("residents")
    probes = F.col("probes")
    sizes_df = bucket_sizes(entries) if sizes_df is None else sizes_df
    joined_df = salted_join(entries, sizes_df, ["bucket"], ["node"])
    n_resident_blocks = F.ceil(residents / block_size)
    n_probe_blocks = F.ceil(probes / block_size)
    entry_hash = F.xxhash64("node", "bucket")
    block = F.when(is_probe, n_resident_blocks + F.pmod(entry_hash, n_probe_blocks))
    n_tiles = n_resident_blocks + F.when(is_probe, 0).otherwise(n_probe_blocks)
    return joined_df.select(
        *entries.columns,
        block.otherwise(F.pmod(entry_hash, n_resident_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
    ).select(
        *entries.drop("is_probe").columns,
        "block",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )


def mark_largest_component_as_probes(
    entries: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Skip comparisons within each bucket's largest connected component of ``edges_df`` (a, b).

    That component's members become probes and all other entries become residents, so every pair
    that could merge two components is still compared. A bucket is changed only if this reduces
    its resident count.
    """
    labeled_df = entries.join(
        connected_components(edges_df).hint("merge"), "node", "left"
    )
    labeled_df = labeled_df.withColumn("component", F.coalesce("component", "node"))
    labeled_df = materialize(labeled_df, "grouped-entries")
    largest_components_df = (
        labeled_df.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("members"),
            F.count_if(~F.col("is_probe")).alias("residents"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by("component", "members").alias("largest"),
            (F.sum("members") - F.max("members") < F.sum("residents")).alias(
                "saves_work"
            ),
        )
        .filter("saves_work")
    )
    joined_df = Lookup(largest_components_df, ["bucket"], "largest").join(
        labeled_df, ["node"], "left"
    )
    is_probe = F.coalesce(F.col("component") == F.col("largest"), F.col("is_probe"))
    return joined_df.withColumn("is_probe", is_probe).select(*entries.columns)


def in_tile_order(rows: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition by tile and block."""
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")


def _find_key_runs(
    batch: pa.RecordBatch, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return find_equal_runs(*(batch[column].to_numpy() for column in columns))


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of :func:`in_tile_order` so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _find_key_runs(batch, TILE_KEY)[0][-1]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        pending = [batch.slice(last_tile_start)]
    yield from pending


def iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the row indices of all candidate pairs in complete ``tiles``, in bounded chunks."""

    def get_run_ends(columns: list[str]) -> np.ndarray:
        starts, ends = _find_key_runs(tiles, columns)
        return np.repeat(ends, ends - starts)

    row_indices = np.arange(len(tiles))
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    candidate_starts = np.where(
        is_diagonal, row_indices + 1, get_run_ends([*TILE_KEY, "block"])
    )
    counts = get_run_ends(TILE_KEY) - candidate_starts
    for start, end in zip(*find_equal_runs(np.cumsum(counts) // _PAIR_BATCH_SIZE)):
        left, right = expand_ranges(candidate_starts[start:end], counts[start:end])
        yield left + start, right


class SpanningForest:
    """A union-find forest over the nodes of a batch. A node may appear in multiple rows."""

    def __init__(self, row_nodes: pa.Array):
        self.nodes, self.first_rows, self.of_row = np.unique(
            row_nodes.to_numpy(), return_index=True, return_inverse=True
        )
        self._roots = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees of each pair of nodes, given as indices into ``nodes``."""
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    @property
    def roots(self) -> np.ndarray:
        """The root of each node in ``nodes``."""
        return self.nodes[self._roots]

    def edges(self) -> Columns:
        """Return (node, root) columns for all non-root nodes."""
        is_non_root = self.roots != self.nodes
        return self.nodes[is_non_root], self.roots[is_non_root]


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` among nodes connected by edges (a, b)."""
    first_ids_df = nodes_df.select("node", "first_id").hint("merge")
    members_df = materialize(
        connected_components(edges_df).join(first_ids_df, "node"), "members"
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = salted_join(
        members_df, materialize(min_ids_df, "components"), ["component"], ["node"]
    )
    component_ids_df = labeled_df.select("node", "component_id").hint("merge")
    return nodes_df.join(component_ids_df, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
