"""Lookup joins that choose a join strategy based on the lookup table's measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from feedlens.operators.skew import HotKeys, uniform_salted_join, join_on
from feedlens.settings import (
    MAX_BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
    STREAM_SALT_BUCKETS,
)
from feedlens.workspace import materialize, materialize_with_metrics

# Estimated size per field and per byte of text in an array or struct, including offsets and padding.
_FIELD_BYTES = 16
_NESTED_BYTES_PER_TEXT_BYTE = 3
# Fraction of fact rows sampled to find popular keys. Affects the join strategy, not the result.
_SAMPLE_FRACTION = 0.1
# Keys are binned by fact row count on a log scale, with this many bins per doubling.
_BINS_PER_DOUBLING = 32


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a join's hash table."""

    def text_bytes(name: str) -> Column:
        return F.zeroifnull(F.octet_length(F.col(name).cast("string")).cast("bigint"))

    size = F.lit(_FIELD_BYTES * (len(schema) + 1))
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += text_bytes(field.name)
        elif not isinstance(field.dataType, AtomicType):
            size += text_bytes(field.name) * _NESTED_BYTES_PER_TEXT_BYTE
    return size


class Lookup:
    """The smaller side of a join, with few rows per key, materialized and measured once.

    A table within the broadcast limit is broadcast. If each shuffle partition fits within the
    limit, a shuffle hash join avoids sorting the fact rows. Anything larger uses a sort-merge
    join, which can spill to disk.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], label: str):
        spark = rows.sparkSession
        self.keys = list(keys)
        size = F.sum(_estimate_row_bytes(rows.schema))
        self.rows, metrics = materialize_with_metrics(rows, label, size=size)
        size_bytes = metrics["size"] or 0
        limit = MAX_BROADCAST_BYTES.value(spark)
        self.is_small = size_bytes <= limit
        fits_per_partition = size_bytes <= limit * SHUFFLE_PARTITIONS.value(spark)
        self._limit = limit
        self._strategy = "shuffle_hash" if fits_per_partition else "merge"

    def join(
        self,
        facts: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        hot_in: DataFrame | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``facts`` to the lookup table, broadcasting it if small and salting otherwise.

        Hot keys are detected in ``facts``, or in ``hot_in`` if given, which should have the same
        keys and be cheaper to read. A stream's hot keys are not known in advance, so all its keys
        are salted. Rows match on equal join keys and the optional ``condition``.
        """
        if self.is_small:
            return join_on(facts, F.broadcast(self.rows), self.keys, how, condition)
        if facts.isStreaming:
            salt_buckets = STREAM_SALT_BUCKETS.value(facts.sparkSession)
            return uniform_salted_join(
                facts, self.rows, self.keys, spread_by, salt_buckets, how, condition
            )
        hot_keys = HotKeys(facts if hot_in is None else hot_in, self.keys)
        return hot_keys.join(
            facts, self.rows.hint(self._strategy), spread_by, how, condition
        )

    def join_mostly_in_place(
        self, facts: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Perform an inner :meth:`join` that shuffles only the fact rows with rare keys.

        If the lookup table exceeds the broadcast limit, its most frequently matched rows are still
        broadcast. ``facts`` may be read several times, so it should be materialized first.
        """
        if self.is_small or (popular_rows := self._popular_rows(facts)) is None:
            return self.join(facts, spread_by)
        broadcast_joined = facts.join(F.broadcast(popular_rows), self.keys)
        return broadcast_joined.unionByName(
            self._join_rare(facts, popular_rows, spread_by)
        )

    def join_partitioned(
        self, facts: DataFrame, num_partitions: int, by: Sequence[str]
    ) -> DataFrame:
        """Perform an inner :meth:`join`, partitioning the result on the ``by`` columns of ``facts``.

        A small lookup table, or the popular rows of a large one, is joined after repartitioning to
        keep the lookup values out of the shuffle.
        """
        if self.is_small:
            return self.join(facts.repartition(num_partitions, *by), spread_by=by)
        if (popular_rows := self._popular_rows(facts)) is None:
            return self.join(facts, spread_by=by).repartition(num_partitions, *by)
        value_cols = self.rows.drop(*self.keys).columns
        deferred_lookup = popular_rows.select(
            *self.keys, F.struct(*value_cols).alias("_late")
        )
        popular_facts = facts.join(F.broadcast(popular_rows), self.keys, "left_semi")
        return (
            self._join_rare(facts, popular_rows, spread_by=by)
            .unionByName(popular_facts, allowMissingColumns=True)
            .repartition(num_partitions, *by)
            .join(F.broadcast(deferred_lookup), self.keys, "left")
            .withColumns(
                {name: F.coalesce(name, F.col("_late")[name]) for name in value_cols}
            )
            .drop("_late")
        )

    def _popular_rows(self, facts: DataFrame) -> DataFrame | None:
        """Return all rows for the most frequent keys, up to the broadcast limit; None if none fit."""
        if self._limit <= 0:
            return None
        sampled_keys = facts.select(*self.keys).sample(_SAMPLE_FRACTION, seed=0)
        key_counts = sampled_keys.groupBy(*self.keys).agg(F.count("*").alias("_facts"))
        tie_break = F.pmod(F.xxhash64(*self.keys), F.lit(1024)) / 1024
        frequency_bin = F.floor(
            F.log2(F.zeroifnull("_facts") + 1 + tie_break) * _BINS_PER_DOUBLING
        )
        binned = self.rows.join(key_counts.hint("merge"), self.keys, "left")
        binned = materialize(
            binned.select(*self.rows.columns, frequency_bin.alias("_grade")), "graded"
        )
        bin_sizes = (
            binned.groupBy("_grade")
            .agg(F.sum(_estimate_row_bytes(self.rows.schema)))
            .collect()
        )
        min_bin, remaining_bytes = None, self._limit
        for bin_id, size in sorted(bin_sizes, reverse=True):
            if size > remaining_bytes:
                break
            min_bin = bin_id
            remaining_bytes = remaining_bytes - size
        return (
            None
            if min_bin is None
            else binned.filter(F.col("_grade") >= min_bin).drop("_grade")
        )

    def _join_rare(
        self, facts: DataFrame, popular_rows: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Perform a salted inner join for the fact rows whose keys are not in ``popular_rows``."""
        rare_facts, rare_rows = (
            side.join(F.broadcast(popular_rows), self.keys, "left_anti")
            for side in (facts, self.rows)
        )
        hot_keys = HotKeys(facts, self.keys)
        return hot_keys.join(rare_facts, rare_rows.hint(self._strategy), spread_by)
