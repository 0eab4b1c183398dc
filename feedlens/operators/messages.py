"""Parsing raw JSON events from files or a message broker, and reading topics by timestamp."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.json_objects import parse_json_object, string_or_default
from feedlens.functions.times import days_before, from_epoch_millis, format_utc

PARTITION_KEYS = ["topic", "partition_id"]
MESSAGE_KEYS = [*PARTITION_KEYS, "msg_offset"]

# Map output column names to event JSON keys. Note that deviceId and deviceid are distinct keys.
_EVENT_KEYS = {"device_id": "deviceId", "newsid": "newsid", "ts": "ts"}
_HANDSET_KEYS = {"install_id": "deviceid", "imei": "imei"}


def _extract_json_fields(
    df: DataFrame, payload: Column, keys: dict[str, str]
) -> DataFrame:
    # Column names are case-insensitive, so rename fields by position before referencing them.
    event = parse_json_object(
        payload, ", ".join(f"{key} string" for key in keys.values())
    )
    renamed = event.cast(f"struct<{', '.join(f'{column} string' for column in keys)}>")
    return df.withColumn("event", evaluate_once(renamed)).select(
        *df.columns, F.col("event").isNull().alias("malformed"), "event.*"
    )


def with_event_fields(df: DataFrame, json_col: str, *extra_keys: str) -> DataFrame:
    """Parse the JSON event in ``json_col`` into log columns.

    Adds ``device_id``, ``newsid``, ``ts`` and any ``extra_keys``, all null for ``malformed`` rows.
    """
    return _extract_json_fields(
        df, F.col(json_col), _EVENT_KEYS | {key: key for key in extra_keys}
    )


def decode_events(
    messages: DataFrame, missing_imei: str = "unknown", strict: bool = False
) -> DataFrame:
    """Decode click and exposure messages into columns, one row per message.

    A message that is not a JSON object is flagged ``malformed``, or fails the job if ``strict``.
    ``imei`` is "null" for a JSON null and ``missing_imei`` when the key is absent.
    """
    payload = F.col("msg_value")
    malformed = F.col("malformed")
    decoded = _extract_json_fields(messages, payload, _EVENT_KEYS | _HANDSET_KEYS)
    if strict:
        error_message = F.format_string(
            "malformed message in %s, partition %d, offset %d", *MESSAGE_KEYS
        )
        decoded = decoded.filter(F.assert_true(~malformed, error_message).isNull())
    imei = string_or_default(payload, "imei", F.col("imei"), missing_imei)
    return decoded.select(
        *MESSAGE_KEYS,
        "malformed",
        "device_id",
        "install_id",
        "newsid",
        F.when(~malformed, imei).alias("imei"),
        format_utc(from_epoch_millis(F.col("ts"))).alias("event_time"),
    )


def first_offsets(messages: DataFrame, start_ms: Column) -> pa.Table:
    """Find each partition's ``first_offset``: the lowest with a timestamp at or after ``start_ms``.

    The result has at most one row per topic partition, regardless of message volume.
    """
    recent_messages = messages.filter(F.col("msg_time") >= F.timestamp_millis(start_ms))
    return (
        recent_messages.groupBy(*PARTITION_KEYS)
        .agg(F.min("msg_offset").alias("first_offset"))
        .toArrow()
    )


def filter_from_offsets(messages: DataFrame, offsets: pa.Table) -> DataFrame:
    """Return all messages at or after the ``offsets`` from :func:`first_offsets`.

    Because of producer clock skew, some messages may have timestamps before the start time.
    Partitions idle since the start time return no rows. Each topic's minimum offset is pushed down
    to the scan as a literal so that older files are skipped.
    """
    offset = F.col("msg_offset")
    topic_filters = [
        (F.col("topic") == row["topic"]) & (offset >= row["first_offset_min"])
        for row in offsets.group_by("topic")
        .aggregate([("first_offset", "min")])
        .to_pylist()
    ]
    return (
        messages.filter(reduce(or_, topic_filters, F.lit(False)))
        .join(
            F.broadcast(messages.sparkSession.createDataFrame(offsets)), PARTITION_KEYS
        )
        .filter(offset >= F.col("first_offset"))
        .select(*MESSAGE_KEYS, "msg_time", "msg_value")
    )


def get_recent_messages_by_topic(
    messages: DataFrame, days_by_topic: Mapping[str, int], as_of_ms: int
) -> list[DataFrame]:
    """Return one DataFrame per topic, starting ``days_by_topic[topic]`` days before ``as_of_ms``."""
    topic = F.col("topic")
    start_times = [
        F.when(topic == name, days_before(as_of_ms, n))
        for name, n in days_by_topic.items()
    ]
    offsets = first_offsets(messages, F.coalesce(*start_times))
    return [
        filter_from_offsets(messages.filter(topic == name), offsets)
        for name in days_by_topic
    ]


def messages_to_log(messages: DataFrame, feed: str) -> DataFrame:
    """Convert click or exposure messages to log rows for ``feed``."""
    return with_event_fields(messages, "msg_value").withColumn("feed", F.lit(feed))


def messages_to_metadata(messages: DataFrame, feed: str) -> DataFrame:
    """Convert article or video messages to metadata lines for ``feed``."""
    return messages.select(F.lit(feed).alias("feed"), F.col("msg_value").alias("line"))
