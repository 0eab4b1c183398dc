"""Jobs that build device profiles from JSON-lines files, broker topics or interaction history."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.filesystem import Folder
from feedlens.functions.times import format_partition_day, days_before, to_millis
from feedlens.jobs.reports import Report, RowCountObserver, count_with_examples
from feedlens.operators import profiles
from feedlens.operators.content import rejected_lines
from feedlens.operators.interactions import is_valid_event, history_to_events
from feedlens.operators.messages import messages_to_log, messages_to_metadata
from feedlens.operators.profiles import COUNT_ENTRIES, ProfileSpec
from feedlens.sources.broker import read_topic_since
from feedlens.sources.stored_tables import DailyTable
from feedlens.sources.text_files import read_event_log, read_metadata, write_lines
from feedlens.stores import interaction_history, store_daily_profiles
from feedlens.workspace import materialize

PROFILE_KINDS = {
    "news": profiles.NEWS_PROFILE,
    "news-smooth": profiles.SMOOTH_NEWS_PROFILE,
    "news-topics": profiles.TOPIC_PROFILE,
    "video": profiles.VIDEO_PROFILE,
    "video-watch-time": profiles.WATCH_TIME_PROFILE,
}
ProfileKind = Literal[*PROFILE_KINDS]
# Excludes watch-time profiles: they need every event, but the history keeps only the latest.
HistoryKind = Literal["news", "news-smooth", "news-topics", "video"]
LineFormat = Literal["packed", "json"]


def _observe_log_quality(log_df: DataFrame) -> RowCountObserver:
    malformed = F.col("malformed")
    return RowCountObserver(
        log_df, malformed=malformed, unusable=~malformed & ~is_valid_event()
    )


def _summarize_metadata_errors(metadata: DataFrame) -> Report:
    rejected_df = materialize(rejected_lines(metadata), "rejected-metadata")
    return {
        name: count_with_examples(rejected_df.filter(F.col("reason") == reason))
        for name, reason in (("malformed", "malformed"), ("unusable", "missing_id"))
    }


def _build_profile_entries(
    clicks: DataFrame,
    inviews: DataFrame,
    metadata: DataFrame,
    spec: ProfileSpec,
    as_of_ms: int,
) -> tuple[DataFrame, Report]:
    """Return the profile entries and a report of the records dropped from each input."""
    click_observer = _observe_log_quality(clicks)
    inview_observer = _observe_log_quality(inviews)
    entries = profiles.profile_entries(
        click_observer.rows, inview_observer.rows, metadata, spec, as_of_ms
    )
    return entries, {
        "as_of_ms": as_of_ms,
        "clicks": click_observer.result(),
        "inviews": inview_observer.result(),
        "metadata": _summarize_metadata_errors(metadata),
    }


def _write(
    entries: DataFrame, output: str, files: int, line_format: LineFormat
) -> Report:
    """Write one line per device and return entry and device counts."""
    entry_observer = RowCountObserver(
        entries,
        clicking=F.col("entry_key") == COUNT_ENTRIES["click_pv"],
        exposed=F.col("entry_key") == COUNT_ENTRIES["inview_pv"],
    )
    materialized_df = materialize(entry_observer.rows, "entries")
    if line_format == "json":
        lines = profiles.json_objects(materialized_df).withColumnRenamed(
            "profile", "line"
        )
    else:
        lines = profiles.packed_lines(materialized_df)
    line_observer = RowCountObserver(lines)
    write_lines(line_observer.rows, "line", output, files)
    counts = entry_observer.result()
    return {
        "entries": counts["rows"],
        "clicking_devices": counts["clicking"],
        "exposed_devices": counts["exposed"],
        "profiled_devices": line_observer.result()["rows"],
    }


def build_profiles(
    spark: SparkSession,
    kind: ProfileKind,
    clicks: str,
    inviews: str,
    metadata: str,
    output: str,
    as_of: datetime | None = None,
    files: int | None = None,
    line_format: LineFormat = "packed",
    statistics: str | None = None,
) -> Report:
    """Build interest profiles from JSON-lines files and write one line per device.

    Each input is a comma-separated list of paths. The output directory must not exist. The as-of
    time defaults to now, and the file count to 20 for plain news profiles and 10 otherwise.
    If a statistics table is given, per-entry statistics are written to the as-of day's partition.
    """
    Folder(spark, output).require_absent()
    spec = PROFILE_KINDS[kind]
    as_of_ms = to_millis(as_of)
    entries, report = _build_profile_entries(
        read_event_log(spark, clicks, spec.feed),
        read_event_log(spark, inviews, spec.feed),
        read_metadata(spark, metadata, spec.feed),
        spec,
        as_of_ms,
    )
    report |= _write(entries, output, files or spec.output_files, line_format)
    if statistics:
        pday = format_partition_day(as_of_ms)
        DailyTable(spark, statistics).write_day(
            profiles.entry_statistics(entries, pday), pday
        )
    return report


def build_daily_profiles(
    spark: SparkSession,
    pday: str,
    clicks: str,
    inviews: str,
    metadata: str,
    statistics: str,
    output: str,
) -> Report:
    """Build one day's news profiles, smoothed with the previous day's averages.

    The inputs are the JSON-lines files that arrived before that day. The job writes its own
    averages to that day's partition for the next run. The output directory must not exist.
    """
    feed = profiles.NEWS_PROFILE.feed
    observers = [
        _observe_log_quality(read_event_log(spark, paths, feed))
        for paths in (clicks, inviews)
    ]
    metadata_df = read_metadata(spark, metadata, feed)
    stats_table = DailyTable(spark, statistics)
    entries = store_daily_profiles(
        observers[0].rows, observers[1].rows, metadata_df, pday, stats_table, output
    )
    counts = entries.agg(
        F.count("*").alias("entries"), F.count("prior").alias("with_prior")
    )
    return {
        "clicks": observers[0].result(),
        "inviews": observers[1].result(),
    } | counts.first().asDict()


def build_broker_profiles(
    spark: SparkSession,
    source: str,
    output: str,
    click_topic: str = "click",
    inview_topic: str = "inview",
    article_topic: str = "news",
    click_days: int = 3,
    inview_days: int = 3,
    article_days: int = 7,
    as_of: datetime | None = None,
    files: int = profiles.NEWS_PROFILE.output_files,
) -> Report:
    """Build news profiles, one line per device, from recent messages in three broker topics.

    The source is kafka://host:port or a Parquet archive. The output directory must not exist.
    """
    Folder(spark, output).require_absent()
    spec = profiles.NEWS_PROFILE
    as_of_ms = to_millis(as_of)
    lookbacks = (
        (click_topic, click_days),
        (inview_topic, inview_days),
        (article_topic, article_days),
    )
    clicks, inviews, articles = (
        read_topic_since(spark, source, topic, days_before(as_of_ms, days))
        for topic, days in lookbacks
    )
    entries, report = _build_profile_entries(
        messages_to_log(clicks, spec.feed),
        messages_to_log(inviews, spec.feed),
        messages_to_metadata(articles, spec.feed),
        spec,
        as_of_ms,
    )
    return report | _write(entries, output, files, "packed")


def build_history_profiles(
    spark: SparkSession,
    kind: HistoryKind,
    table: str,
    metadata: str,
    output: str,
    as_of: datetime | None = None,
    files: int | None = None,
    line_format: LineFormat = "packed",
) -> Report:
    """Build interest profiles from the stored interaction history instead of the raw logs.

    Equivalent to running build-profiles on all logs that were merged into the table.
    """
    Folder(spark, table).require_present()
    Folder(spark, output).require_absent()
    spec = PROFILE_KINDS[kind]
    as_of_ms = to_millis(as_of)
    events = history_to_events(interaction_history(spark, table).read())
    metadata_df = read_metadata(spark, metadata, spec.feed)
    entries = profiles.entries_from_events(events, metadata_df, spec, as_of_ms)
    report = {"as_of_ms": as_of_ms, "metadata": _summarize_metadata_errors(metadata_df)}
    return report | _write(entries, output, files or spec.output_files, line_format)
