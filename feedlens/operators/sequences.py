"""Running sums and numeric ranges over data too large for one task, such as a whole log file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.settings import LINES_PER_BLOCK, ROWS_PER_SALT


def with_running_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    block_id: Column,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per group, including the current row, for each entry of ``sums``.

    ``block_id`` splits a group into bounded blocks and must be non-decreasing in ``order_by``.
    Each block is summed independently and offset by the total of the preceding blocks, so the
    group-wide window only processes one row per block. ``partition_by`` columns must not be null.
    """
    with_blocks = df.withColumn("_block", block_id)
    block_keys = [*partition_by, "_block"]
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = with_blocks.groupBy(*block_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    offset_exprs = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in sums
    ]
    block_offsets = block_totals.select(
        *block_keys, F.struct(*offset_exprs).alias("_carried")
    )
    totals = {
        name: F.sum(sums[name]).over(running_window) + F.col("_carried")[name]
        for name in sums
    }
    return (
        with_blocks.join(block_offsets, block_keys)
        .withColumns(totals)
        .select(*df.columns, *sums)
    )


def line_block_id(df: DataFrame) -> Column:
    """Return the ID of the block of consecutive lines that contains the row's ``line_no``."""
    return F.floor(F.col("line_no") / LINES_PER_BLOCK.value(df.sparkSession))


def with_running_sums_per_file(
    df: DataFrame, sums: Mapping[str, Column], order_in_line: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_running_sums` per ``file_id``, ordered by ``line_no``."""
    return with_running_sums(
        df, ["file_id"], line_block_id(df), ["line_no", *order_in_line], sums
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_column: str
) -> DataFrame:
    """Repeat each row per number from ``first`` to ``last``, splitting long ranges across tasks."""
    chunk_size = ROWS_PER_SALT.value(df.sparkSession)
    chunk_start = F.col("_start")
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(chunk_size)))
    )
    numbers = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, last))
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_column, numbers)
        .drop("_start")
    )
