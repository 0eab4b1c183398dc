"""Streaming socket, log agent, broker and file sources, normalized to ``sent_at`` and ``line``."""

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import decode_utf8

AGENT_EVENT_SCHEMA = "sent_at timestamp, payload binary"
_SOCKET_SCHEME = "socket://"


def _to_timestamped_lines(df: DataFrame, time_col: str, text: Column) -> DataFrame:
    return df.select(F.col(time_col).alias("sent_at"), text.alias("line")).filter(
        F.isnotnull("line")
    )


def plain_lines(messages: DataFrame) -> DataFrame:
    """Select the non-null lines from messages that already have a ``line`` column."""
    return _to_timestamped_lines(messages, "sent_at", F.col("line"))


def agent_lines(events: DataFrame) -> DataFrame:
    """Decode log agent events whose binary ``payload`` is one line of possibly malformed UTF-8."""
    return _to_timestamped_lines(events, "sent_at", decode_utf8(F.col("payload")))


def broker_lines(messages: DataFrame) -> DataFrame:
    """Return broker message values with their producer timestamps."""
    return _to_timestamped_lines(messages, "msg_time", F.col("msg_value"))


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams by column name. Each source advances independently and tracks its own offsets."""
    return reduce(DataFrame.unionByName, streams)


def stream_text(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines with arrival timestamps from ``socket://host:port`` or a directory's new text files.

    Socket sources are not replayable, so data received during a failed batch is lost.
    """
    if source.startswith(_SOCKET_SCHEME):
        address = urlsplit(source)
        reader = spark.readStream.format("socket").option("includeTimestamp", True)
        socket_df = reader.options(host=address.hostname, port=address.port).load()
        return _to_timestamped_lines(socket_df, "timestamp", F.col("value"))
    file_df = spark.readStream.text(source)
    return _to_timestamped_lines(
        file_df, "_metadata.file_modification_time", F.col("value")
    )


def stream_agent_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from the Parquet files of binary events that a log agent writes to ``input_dir``."""
    return agent_lines(spark.readStream.schema(AGENT_EVENT_SCHEMA).parquet(input_dir))
