"""Tuning settings read from the Spark session. They affect query plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size for broadcasting a lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = Setting("spark.feedlens.maxBroadcastBytes", 64 * 1024 * 1024)
# Keys with more rows than this are treated as skewed and salted into buckets of about this size.
ROWS_PER_SALT = Setting("spark.feedlens.rowsPerLane", 50_000)
# Salt buckets per key in streaming shuffle joins. Skew is not known up front, so all are salted.
STREAM_SALT_BUCKETS = Setting("spark.feedlens.streamLanes", 8)
# Block size, in lines, for processing that depends on line order within a file.
LINES_PER_BLOCK = Setting("spark.feedlens.linesPerBlock", 4096)
# Built-in Spark setting, used as a proxy for the workload size the session is configured for.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
