"""Readers for broker messages from Kafka or from a Parquet archive of its topics.

A ``source`` is either ``kafka://host:port[,host:port]`` or the path of an archive directory.
Reading from Kafka requires Spark's Kafka connector on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import decode_utf8
from feedlens.operators.messages import first_offsets, filter_from_offsets
from feedlens.sources.tables import SCHEMAS
from feedlens.workspace import materialize

_KAFKA_SCHEME = "kafka://"
_ARCHIVE_SCHEMA = SCHEMAS["broker_records"]


def kafka_options(
    source: str, topics: Sequence[str], start_ms: int | None = None
) -> dict[str, str]:
    """Build connector options to read ``topics`` from ``start_ms`` or the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": source.removeprefix(_KAFKA_SCHEME),
        "subscribe": ",".join(topics),
    }
    if start_ms is None:
        return {**options, "startingOffsets": "earliest"}
    # Without the "latest" strategy, the read fails if a partition has no messages since start_ms.
    return {
        **options,
        "startingTimestamp": str(start_ms),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the archive schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        decode_utf8(F.col("key")).alias("msg_key"),
        decode_utf8(F.col("value")).alias("msg_value"),
    )


def read_messages(
    spark: SparkSession, source: str, topics: Sequence[str], start_ms: int | None = None
) -> DataFrame:
    """Read the retained messages of ``topics``. Only Kafka sources seek to ``start_ms``."""
    if source.startswith(_KAFKA_SCHEME):
        options = kafka_options(source, topics, start_ms)
        return from_kafka_records(spark.read.format("kafka").options(**options).load())
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(source)
        .filter(F.col("topic").isin(*topics))
    )


def read_topic_since(
    spark: SparkSession, source: str, topic: str, start_ms: int
) -> DataFrame:
    """Read a topic from each partition's first offset at or after ``start_ms``.

    Kafka reads are materialized so reuse does not refetch. Archive scans start at those offsets.
    """
    messages = read_messages(spark, source, [topic], start_ms)
    if source.startswith(_KAFKA_SCHEME):
        return materialize(messages.drop("msg_key"), "messages")
    return filter_from_offsets(messages, first_offsets(messages, F.lit(start_ms)))


def stream_messages(
    spark: SparkSession, source: str, topics: Sequence[str]
) -> DataFrame:
    """Stream ``topics``, starting from the earliest retained messages."""
    if source.startswith(_KAFKA_SCHEME):
        options = kafka_options(source, topics)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    archive = spark.readStream.schema(_ARCHIVE_SCHEMA).parquet(source)
    return archive.filter(F.col("topic").isin(*topics))
