"""Schemas and readers for a data directory's tables, each a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

_FEED_LOG_SCHEMA = (
    "device_id string, newsid string, ts string, feed string, pday string, visit_token string, "
    "page_no string, pos string, chan_id string, os string, app_version string, netmodel string, "
    "ip string, dhid string, imei string"
)
_NUMBERED_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "click_log": _FEED_LOG_SCHEMA,
    "inview_log": _FEED_LOG_SCHEMA,
    "play_log": "device_id string, newsid string, played_ms bigint, length_ms bigint",
    "content_meta": "feed string, pday string, line string",
    "feature_prior": "target_key string, avg_value double, pday string",
    "broker_records": (
        "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, "
        "msg_key string, msg_value string"
    ),
    "text_stream": "channel string, sent_at timestamp, line string, payload binary",
    "access_log": _NUMBERED_LINES_SCHEMA,
    "http_log": _NUMBERED_LINES_SCHEMA,
    "box_log": _NUMBERED_LINES_SCHEMA,
    "person_lines": _NUMBERED_LINES_SCHEMA,
    "ip_ranges": "line_no bigint, line string",
    "cell_puts": (
        "put_seq bigint, row_key string, col_family string, qualifier string, cell_value string, "
        "version_ms bigint, pday string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
