"""Queries on the write log of a wide-column user table.

The jobs in :mod:`feedlens.jobs.cells` provide the same puts, gets and scans on a persisted table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import cells
from feedlens.sources.tables import read_table
from feedlens.stores import cell_table
from feedlens.workspace import scratch_path


def _read_cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def cell_upsert(
    spark: SparkSession,
    data_dir: str,
    first_new_day: str = "20190131",
    table: str | None = None,
) -> DataFrame:
    """Upsert the writes before ``first_new_day``, then the rest, and return the stored cells."""
    target_table = cell_table(spark, table or scratch_path(spark, "cells"))
    writes = _read_cell_writes(spark, data_dir)
    is_new = F.col("pday") >= first_new_day
    target_table.merge(writes.filter(~is_new))
    target_table.merge(writes.filter(is_new))
    return target_table.read().select(*cells.CELL_KEYS, "cell_value", "version_ms")


def cell_row_get(
    spark: SparkSession, data_dir: str, row_keys: Sequence[str] = ("rk0001",)
) -> DataFrame:
    """Return all current cells for the given row keys, regardless of row width."""
    return cells.get_rows(_read_cell_writes(spark, data_dir), row_keys)


def cell_family_scan(spark: SparkSession, data_dir: str, below: str = "2") -> DataFrame:
    """Return the current cells of all column families that sort before ``below``."""
    return cells.scan(
        _read_cell_writes(spark, data_dir),
        cells.build_scan_filter(families_below=below),
    )


def cell_row_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str = "rowkey_1",
    stop: str = "rowkey_2",
    up_to: str = "rk002",
) -> DataFrame:
    """Run two row key scans: "range" over ``[start, stop)`` and "up_to" over keys ``<= up_to``."""
    return cells.scan_many(
        _read_cell_writes(spark, data_dir),
        range=cells.build_scan_filter(start=start, stop=stop),
        up_to=cells.build_scan_filter(up_to=up_to),
    )


def cell_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's column families and their sizes."""
    return cells.aggregate_family_stats(_read_cell_writes(spark, data_dir))


def cell_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current cells into one typed row per user."""
    return cells.pivot_user_rows(_read_cell_writes(spark, data_dir))
