"""Top-N ranking and row numbering without moving a whole table or large group to one partition."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.evaluation import order_keys_for_sort
from feedlens.operators.sequences import explode_range, with_running_sums
from feedlens.workspace import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1 in the int column ``rank_col``.

    For small limits, Spark's window group limit optimization truncates each group in every task
    before the shuffle, so even huge groups shuffle few rows. Larger limits fall back to a
    distributed sort. Prefer listing ``group_cols`` from coarsest to finest.
    """
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit < int(group_limit_threshold):
        row_number = F.row_number().over(
            Window.partitionBy(*order_keys_for_sort(group_cols)).orderBy(*order_by)
        )
        ranked = df.withColumn(rank_col, row_number)
    else:
        ranked = number_rows_per_group(df, group_cols, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n_overall(
    df: DataFrame, count_col: str, label_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` labels by count, ranked from 1, breaking ties by ascending label."""
    top_rows = df.orderBy(F.desc(count_col), label_col).limit(limit)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col(count_col), label_col, count_col))
    )
    return (
        top_rows.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select(
            (F.col("index") + 1).alias(rank_col),
            f"entry.{label_col}",
            f"entry.{count_col}",
        )
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows, adding a partition id (``_slice``) and consecutive ids within it (``_serial``).

    The result is materialized because range partition boundaries are resampled on every run.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_cols), "sorted")


def _with_partition_offset(
    sorted_df: DataFrame, size: Column, origin: Column
) -> DataFrame:
    """Add ``_shift``: the total ``size`` of preceding partitions minus this partition's ``origin``.

    Only one row per shuffle partition is collected and broadcast.
    """
    partition_stats = sorted_df.groupBy("_slice").agg(
        size.alias("size"), origin.alias("origin")
    )
    stats_table = partition_stats.toArrow().sort_by("_slice")
    preceding_sizes = pc.subtract(
        pc.cumulative_sum(stats_table["size"]), stats_table["size"]
    )
    offsets = pa.table(
        {
            "_slice": stats_table["_slice"],
            "_shift": pc.subtract(preceding_sizes, stats_table["origin"]),
        }
    )
    return sorted_df.join(
        F.broadcast(sorted_df.sparkSession.createDataFrame(offsets)), "_slice"
    )


def number_rows(df: DataFrame, order_by: Order, rank_col: str) -> DataFrame:
    """Number all rows consecutively from 1 in the bigint column ``rank_col``.

    Tied rows go to the same partition, so ``order_by`` should end with a unique key.
    """
    sorted_df = _with_partition_offset(
        _range_partition_and_sort(df, order_by),
        size=F.count("*"),
        origin=F.min("_serial"),
    )
    return sorted_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift") + 1).alias(rank_col)
    )


def number_rows_with_duplicates(
    df: DataFrame, order_by: Order, rank_col: str
) -> DataFrame:
    """Number rows like :func:`number_rows`, for data with duplicates and no unique key.

    Only distinct rows are sorted. Each is then expanded into one numbered row per occurrence.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    sorted_df = _with_partition_offset(
        _range_partition_and_sort(row_counts, order_by),
        size=F.sum("_copies"),
        origin=F.lit(0),
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy("_slice").orderBy("_serial")
    )
    rank_ranges = sorted_df.select(
        *df.columns, "_copies", (running_count + F.col("_shift")).alias("_last")
    )
    first_rank = F.col("_last") - F.col("_copies") + 1
    return explode_range(rank_ranges, first_rank, F.col("_last"), rank_col).select(
        *df.columns, rank_col
    )


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the bigint column ``rank_col``, for groups of any size."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    numbered = with_running_sums(
        sorted_df, group_cols, F.col("_slice"), ["_serial"], {rank_col: F.lit(1)}
    )
    return numbered.select(*df.columns, rank_col)
