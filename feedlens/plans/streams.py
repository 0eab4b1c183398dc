"""Streaming queries over the tables in a data directory.

Each query processes all available files and returns its result table. When called again with
the same ``destination``, it resumes from its checkpoint and processes only new files. Without a
``destination``, it starts a new run in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.interactions import CLICK, INVIEW
from feedlens.plans import inputs
from feedlens.plans.inputs import AS_OF_MS
from feedlens.sources.tables import stream_table
from feedlens.streaming import interests, sources, traffic, words
from feedlens.streaming.sinks import Destination


def _stream_channel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, "text_stream").filter(F.col("channel") == name)


def _stream_topics(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return stream_table(spark, data_dir, "broker_records").filter(
        F.col("topic").isin(*names)
    )


def _socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.plain_lines(_stream_channel(spark, data_dir, "socket"))


def _agent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.agent_lines(_stream_channel(spark, data_dir, "agent"))


def _broker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.broker_lines(_stream_topics(spark, data_dir, "text"))


def stream_word_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count words in the socket stream per 5-second window."""
    destination = destination or Destination.scratch(spark)
    lines = _socket_lines(spark, data_dir)
    return words.start_window_counts(lines, destination).final()


def stream_running_word_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Maintain a running count of each word in the socket stream."""
    destination = destination or Destination.scratch(spark)
    lines = _socket_lines(spark, data_dir)
    return words.start_total_counts(lines, destination).final()


def stream_sampled_word_count(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    window_seconds: int = 5,
    slide_seconds: int = 10,
) -> DataFrame:
    """Count socket words in windows shorter than their slide (default: 5 of every 10 seconds)."""
    destination = destination or Destination.scratch(spark)
    lines = _socket_lines(spark, data_dir)
    windows = words.EventTimeWindows(window_seconds, slide_seconds)
    return words.start_window_counts(lines, destination, windows).final()


def stream_top_words(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Return the three most frequent words in the socket stream per 5-second window."""
    destination = destination or Destination.scratch(spark)
    lines = _socket_lines(spark, data_dir)
    return words.start_top_words(lines, destination).final()


def approx_frequent_words(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Estimate counts of the most frequent words in the socket stream using bounded state."""
    destination = destination or Destination.scratch(spark)
    lines = _socket_lines(spark, data_dir)
    return words.start_frequent_words(lines, destination).final()


def stream_payload_word_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count words in the log agent's binary payloads per 5-second window."""
    destination = destination or Destination.scratch(spark)
    lines = _agent_lines(spark, data_dir)
    return words.start_window_counts(lines, destination).final()


def stream_payload_running_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Compute cumulative word counts by window for the log agent stream."""
    destination = destination or Destination.scratch(spark)
    lines = _agent_lines(spark, data_dir)
    return words.start_running_totals(lines, destination).final()


def stream_broker_word_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count words per 5-second window across all partitions of the broker's text topic."""
    destination = destination or Destination.scratch(spark)
    lines = _broker_lines(spark, data_dir)
    return words.start_window_counts(lines, destination).final()


def stream_union_word_count(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count words per 5-second window across the socket, log agent and text topic streams."""
    destination = destination or Destination.scratch(spark)
    lines = sources.union_streams(
        _socket_lines(spark, data_dir),
        _agent_lines(spark, data_dir),
        _broker_lines(spark, data_dir),
    )
    return words.start_window_counts(lines, destination).final()


def stream_latest_interactions(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Track the latest click and exposure per device and article from the broker topics."""
    destination = destination or Destination.scratch(spark)
    messages = _stream_topics(spark, data_dir, CLICK, INVIEW)
    return interests.start_latest_interactions(messages, destination).final()


def stream_category_interest(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    as_of_ms: int = AS_OF_MS,
) -> DataFrame:
    """Track time-decayed interest per device and news category from the click topic."""
    destination = destination or Destination.scratch(spark)
    clicks = _stream_topics(spark, data_dir, CLICK)
    metadata = inputs.read_metadata(spark, data_dir)
    return interests.start_category_interest(
        clicks, metadata, as_of_ms, destination
    ).final()


def stream_hourly_pv_uv(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count hourly page views and exact unique visitors in the access log."""
    destination = destination or Destination.scratch(spark)
    lines = stream_table(spark, data_dir, "access_log")
    return traffic.start_hourly_visitors(lines, destination).final()


def stream_region_visits(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count the network operator's requests per city and hour for a heat map."""
    destination = destination or Destination.scratch(spark)
    lines = stream_table(spark, data_dir, "http_log")
    ip_index = inputs.load_ip_range_index(spark, data_dir)
    return traffic.start_region_visits(lines, ip_index, destination).final()
