"""A wide-column table stored as rows of cells: upserts, gets, scans and a typed view.

A cell is identified by ``row_key``, ``col_family`` and ``qualifier``. The functions accept cell
writes from either a write log or a stored table. Keys are compared in UTF-8 byte order, and key
predicates are pushed down to the Parquet scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import parse_unsigned_long

CELL_KEYS = ["row_key", "col_family", "qualifier"]
VERSIONED_VALUE_COLUMNS = ["version_ms", "put_seq", "cell_value"]
CELL_SCHEMA = (
    "row_key string, col_family string, qualifier string, "
    "version_ms bigint, put_seq bigint, cell_value string"
)


def get_latest_cells(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cell by ``version_ms``, then by ``put_seq``."""
    latest = F.max(F.struct(*VERSIONED_VALUE_COLUMNS))
    return (
        writes.groupBy(*CELL_KEYS)
        .agg(latest.alias("newest"))
        .select(*CELL_KEYS, "newest.*")
    )


def build_scan_filter(
    start: str | None = None,
    stop: str | None = None,
    up_to: str | None = None,
    families_below: str | None = None,
) -> Column:
    """Build a scan predicate. The row key range includes ``start`` and ``up_to`` but not ``stop``."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("row_key") >= start
    if stop is not None:
        condition &= F.col("row_key") < stop
    if up_to is not None:
        condition &= F.col("row_key") <= up_to
    if families_below is not None:
        condition &= F.col("col_family") < families_below
    return condition


def scan(writes: DataFrame, condition: Column) -> DataFrame:
    """Return the latest ``cell_value`` of each cell whose keys match ``condition``."""
    return get_latest_cells(writes.filter(condition)).select(*CELL_KEYS, "cell_value")


def scan_many(writes: DataFrame, **conditions: Column) -> DataFrame:
    """Run multiple scans in a single pass, labelling the results with ``scan_name``."""
    matches_any = F.lit(False)
    for condition in conditions.values():
        matches_any |= condition
    scan_names = F.array_compact(
        F.array(*[F.when(matches, name) for name, matches in conditions.items()])
    )
    return scan(writes, matches_any).select(
        F.explode(scan_names).alias("scan_name"), "*"
    )


def get_rows(writes: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Return the latest cells for the given row keys, each also formatted as ``cell_text``."""
    cell_text = F.format_string("%s==> %s{%s:%s}", *CELL_KEYS, "cell_value")
    return scan(writes, F.col("row_key").isin(list(row_keys))).withColumn(
        "cell_text", cell_text
    )


def aggregate_family_stats(writes: DataFrame) -> DataFrame:
    """Count rows, cells and writes per column family."""
    return (
        writes.groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("writes"))
        .groupBy("col_family")
        .agg(
            F.count_distinct("row_key").alias("row_count"),
            F.count("*").alias("cell_count"),
            F.sum("writes").alias("write_count"),
        )
    )


def pivot_user_rows(writes: DataFrame) -> DataFrame:
    """Pivot the user table to one typed row per key, with name, age, city and cell count."""

    def get_cell_value(family: str, qualifier: str) -> Column:
        matches_column = (F.col("col_family") == family) & (
            F.col("qualifier") == qualifier
        )
        return F.max(F.when(matches_column, F.col("cell_value")))

    return (
        get_latest_cells(writes)
        .groupBy("row_key")
        .agg(
            get_cell_value("info", "name").alias("name"),
            parse_unsigned_long(get_cell_value("info", "age"), 9)
            .cast("int")
            .alias("age"),
            get_cell_value("base_info", "city").alias("city"),
            F.count("*").alias("cell_count"),
        )
    )
