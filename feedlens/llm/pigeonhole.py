"""Hamming distance search planning with the general pigeonhole principle (Qin et al., "GPH", 2018).

Split the bits into partitions, and give partition ``i`` a threshold ``t[i] >= -1``. If the sum of
``t[i] + 1`` exceeds a given distance, then any two fingerprints within that distance differ in at
most ``t[i]`` bits of some partition ``i``. Every such allocation finds all pairs; which one is
cheapest depends on the data distribution.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.batches import sum_over_batches

FINGERPRINT_BITS = 64
# Value frequencies are counted per chunk of this many bits. Chunks are assumed to be independent.
_CHUNK_BITS = 8
_CHUNK_VALUES = np.arange(1 << _CHUNK_BITS)
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint ``bits`` and the Hamming distance ``threshold`` for candidates."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        """The partition's bits as an unsigned bitmask."""
        return sum(1 << bit for bit in self.bits)

    def flips(self) -> list[int]:
        """Return every unsigned mask that flips at most ``threshold`` of the partition's bits."""
        subsets_by_size = (
            combinations(self.bits, size) for size in range(self.threshold + 1)
        )
        return [
            sum(1 << bit for bit in subset)
            for subsets in subsets_by_size
            for subset in subsets
        ]


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    raw_bytes = batch["node"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _count_co_occurrences(batch: pa.RecordBatch) -> np.ndarray:
    """Count how often each pair of bits is set. An extra always-set bit provides the totals."""
    bits = np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
    return bits.T @ bits


def group_correlated_bits(
    co_occurrences: np.ndarray, n_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into groups of near-equal size by greedily adding the most correlated bit."""
    frequencies = co_occurrences / max(co_occurrences[-1, -1], 1)
    covariance = frequencies[:-1, :-1] - np.outer(
        frequencies[-1, :-1], frequencies[-1, :-1]
    )
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    squared_corr = (covariance / np.outer(stddevs, stddevs)) ** 2
    unassigned = list(range(len(squared_corr)))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    squared_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def _estimate_distance_distributions(
    nodes: DataFrame, groups: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Estimate the distribution of pairwise Hamming distances for each bit group."""
    chunks = [
        (group_index, list(group[start : start + _CHUNK_BITS]))
        for group_index, group in enumerate(groups)
        for start in range(0, len(group), _CHUNK_BITS)
    ]

    def count_chunk_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch)
        values = [np.packbits(bits[:, chunk], axis=1).ravel() for _, chunk in chunks]
        return np.array(
            [np.bincount(chunk, minlength=len(_CHUNK_VALUES)) for chunk in values]
        )

    counts = sum_over_batches(
        nodes, count_chunk_values, (len(chunks), len(_CHUNK_VALUES))
    )
    distances = np.bitwise_count(_CHUNK_VALUES[:, None] ^ _CHUNK_VALUES).ravel()
    distributions_by_group: list[list[np.ndarray]] = [[] for _ in groups]
    for (group_index, _), frequencies in zip(chunks, counts / max(counts[0].sum(), 1)):
        distributions_by_group[group_index].append(
            np.bincount(distances, np.outer(frequencies, frequencies).ravel())
        )
    return [
        reduce(np.convolve, distributions) for distributions in distributions_by_group
    ]


def allocate_thresholds(costs: list[list[float]], max_distance: int) -> tuple[int, ...]:
    """Return the minimum-cost thresholds that find every pair within ``max_distance``.

    ``costs[i][t]`` is the cost of threshold ``t`` in partition ``i``. Uses dynamic programming over
    the partitions and the running sum of ``t + 1``.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_budget = [0.0, *partition_costs]
        best = {
            total: min(
                (cost + cost_by_budget[total - used], (*thresholds, total - used - 1))
                for used, (cost, thresholds) in best.items()
                if used <= total
            )
            for total in range(max_distance + 2)
        }
    return best[max_distance + 1][1]


def plan_partitions(nodes: DataFrame, max_distance: int) -> list[BitPartition]:
    """Choose bit partitions and thresholds for the distinct fingerprints in the ``node`` column.

    Each partition gets about log2(n) bits, so that its buckets stay small as the corpus grows.
    """
    nodes = nodes.select("node")
    co_occurrences = sum_over_batches(
        nodes, _count_co_occurrences, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    n_nodes = max(co_occurrences[-1, -1], 2)
    n_groups = max(2, min(max_distance, round(FINGERPRINT_BITS / math.log2(n_nodes))))
    groups = group_correlated_bits(co_occurrences, n_groups)

    def estimate_node_cost(
        n_bits: int, distribution: np.ndarray, threshold: int
    ) -> float:
        n_probes = (
            1 + sum(math.comb(n_bits, size) for size in range(threshold + 1))
        ) / 2
        return (
            _PROBE_COST * n_probes + n_nodes / 2 * distribution[: threshold + 1].sum()
        )

    costs = [
        [
            estimate_node_cost(len(group), distribution, threshold)
            for threshold in range(max_distance + 1)
        ]
        for group, distribution in zip(
            groups, _estimate_distance_distributions(nodes, groups)
        )
    ]
    return list(map(BitPartition, groups, allocate_thresholds(costs, max_distance)))
