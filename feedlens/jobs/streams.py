"""Streaming jobs. Each runs until its stream ends or is stopped."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.times import to_millis
from feedlens.jobs.reports import Report
from feedlens.operators.content import NEWS
from feedlens.operators.geolocation import IpRangeIndex
from feedlens.sources.broker import stream_messages
from feedlens.sources.text_files import read_metadata, read_numbered_lines, split_list
from feedlens.streaming import interests, sources, traffic, words
from feedlens.streaming.sinks import Destination, StreamingResult

WordResult = Literal["windows", "top", "growing-totals", "totals", "frequent"]


def _finalize_stream(stream: StreamingResult) -> Report:
    return {"result_rows": stream.final().count()}


def _read_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return sources.stream_text(spark, folder).select("line")


def stream_words(
    spark: SparkSession,
    result: WordResult,
    destination: Destination,
    text: str | None = None,
    agent: str | None = None,
    broker: str | None = None,
    topics: str = "text",
    window_seconds: int = 5,
    slide_seconds: int | None = None,
    max_lateness: str | None = None,
) -> Report:
    """Count words over the union of one or more streaming sources.

    Text is read from a directory or socket://host:port, binary agent events from a directory of
    Parquet files, and the comma-separated topics from kafka://host:port or a Parquet archive.
    """
    streams = []
    if text:
        streams.append(sources.stream_text(spark, text))
    if agent:
        streams.append(sources.stream_agent_events(spark, agent))
    if broker:
        streams.append(
            sources.broker_lines(stream_messages(spark, broker, split_list(topics)))
        )
    if not streams:
        raise ValueError("name at least one source: text, agent or broker")
    lines = sources.union_streams(*streams)
    windows = words.EventTimeWindows(window_seconds, slide_seconds, max_lateness)
    start_fns = {
        "windows": lambda: words.start_window_counts(lines, destination, windows),
        "top": lambda: words.start_top_words(lines, destination, windows),
        "growing-totals": lambda: words.start_running_totals(
            lines, destination, windows
        ),
        "totals": lambda: words.start_total_counts(lines, destination),
        "frequent": lambda: words.start_frequent_words(lines, destination),
    }
    return _finalize_stream(start_fns[result]())


def stream_interactions(
    spark: SparkSession,
    source: str,
    destination: Destination,
    topics: str = "click,inview",
) -> Report:
    """Track the latest click and exposure per device and article from broker topics."""
    messages = stream_messages(spark, source, split_list(topics))
    return _finalize_stream(interests.start_latest_interactions(messages, destination))


def stream_categories(
    spark: SparkSession,
    source: str,
    metadata: str,
    as_of: datetime,
    destination: Destination,
    topic: str = "click",
) -> Report:
    """Track category interest per device from the click topic and JSON-lines article metadata.

    Weights are relative to the as-of time, which must stay the same across restarts.
    """
    clicks = stream_messages(spark, source, [topic])
    articles = read_metadata(spark, metadata, NEWS)
    stream = interests.start_category_interest(
        clicks, articles, to_millis(as_of), destination
    )
    return _finalize_stream(stream)


def stream_visitors(
    spark: SparkSession,
    folder: str,
    destination: Destination,
    max_lateness: str | None = None,
) -> Report:
    """Count hourly page views and exact unique visitors as access logs arrive in a directory."""
    lines = _read_log_stream(spark, folder)
    return _finalize_stream(
        traffic.start_hourly_visitors(lines, destination, max_lateness)
    )


def stream_regions(
    spark: SparkSession,
    folder: str,
    ranges: str,
    destination: Destination,
    max_lateness: str | None = None,
) -> Report:
    """Count visits per hour and city as pipe-separated request logs arrive in a directory."""
    lines = _read_log_stream(spark, folder)
    ip_index = IpRangeIndex(read_numbered_lines(spark, ranges))
    return _finalize_stream(
        traffic.start_region_visits(lines, ip_index, destination, max_lateness)
    )
