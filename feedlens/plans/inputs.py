"""Shared query inputs loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.geolocation import IpRangeIndex
from feedlens.operators.interactions import (
    union_logs,
    pair_weights_from_logs,
    usable_events,
)
from feedlens.sources.tables import read_table

# Default as-of time for queries: 2019-02-01T00:00:00Z.
AS_OF_MS = 1_548_979_200_000


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click log."""
    return read_table(spark, data_dir, "click_log")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the click log and the exposure log."""
    return read_clicks(spark, data_dir), read_table(spark, data_dir, "inview_log")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events from the click and exposure logs."""
    return usable_events(union_logs(*read_logs(spark, data_dir)))


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw article and video metadata lines."""
    return read_table(spark, data_dir, "content_meta")


def pairs(spark: SparkSession, data_dir: str, as_of_ms: int) -> DataFrame:
    """Compute device-item pair weights from the click and exposure logs."""
    return pair_weights_from_logs(*read_logs(spark, data_dir), as_of_ms)


def load_click_pair_weights(
    spark: SparkSession, data_dir: str, as_of_ms: int
) -> DataFrame:
    """Compute pair weights from clicks only, to avoid scanning the much larger exposure log."""
    return pair_weights_from_logs(read_clicks(spark, data_dir), None, as_of_ms)


def load_ip_range_index(spark: SparkSession, data_dir: str) -> IpRangeIndex:
    """Load the IP ranges and index them for lookups."""
    return IpRangeIndex(read_table(spark, data_dir, "ip_ranges"))
