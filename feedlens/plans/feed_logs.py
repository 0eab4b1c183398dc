"""Queries over raw click and exposure events from the logs and broker topics.

The jobs in :mod:`feedlens.jobs.tables` run the daily merge and the broker reads on raw inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import days_before
from feedlens.operators import engagement, feed_reports, messages
from feedlens.operators.content import NEWS, VIDEO
from feedlens.operators.interactions import CLICK, INVIEW, to_history_rows
from feedlens.plans import inputs
from feedlens.plans.inputs import AS_OF_MS
from feedlens.sources.tables import read_table
from feedlens.stores import interaction_history
from feedlens.workspace import scratch_path


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct devices per feed across the click and exposure logs."""
    return feed_reports.active_devices(*inputs.read_logs(spark, data_dir))


def cross_feed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that clicked both news and videos."""
    return feed_reports.find_audience_overlap(
        inputs.read_clicks(spark, data_dir), NEWS, VIDEO
    )


def click_inview_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clicks to exposures on device and item, and compute the click delay."""
    return feed_reports.compute_click_delays(*inputs.read_logs(spark, data_dir))


def article_counts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-item row counts of both logs and rank them in descending order."""
    return feed_reports.rank_item_counts(*inputs.read_logs(spark, data_dir))


def article_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article and video by the Wilson lower bound of its click rate."""
    return feed_reports.compute_item_click_rates(*inputs.read_logs(spark, data_dir))


def feed_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposures, clicks and active devices per feed and event-time hour."""
    return feed_reports.aggregate_hourly_traffic(*inputs.read_logs(spark, data_dir))


def position_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by page and list position."""
    return engagement.click_rates_by_position(inputs.read_events(spark, data_dir))


def visit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visit count, visits with a click and visit duration by last page reached."""
    return engagement.visit_depth(inputs.read_events(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new devices."""
    return engagement.compute_retention(inputs.read_events(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that the profile jobs drop or cannot match, by day and reason."""
    clicks, inviews = inputs.read_logs(spark, data_dir)
    return feed_reports.summarize_log_quality(
        clicks, inviews, inputs.read_metadata(spark, data_dir)
    )


def interaction_daily_merge(
    spark: SparkSession,
    data_dir: str,
    first_new_day: str = "20190130",
    table: str | None = None,
) -> DataFrame:
    """Merge three batches (before, on and after ``first_new_day``) and return the history."""
    history = interaction_history(
        spark, table or scratch_path(spark, "interaction-history")
    )
    clicks, inviews = inputs.read_logs(spark, data_dir)
    pday = F.col("pday")
    for day_filter in (
        pday < first_new_day,
        pday == first_new_day,
        pday > first_new_day,
    ):
        history.merge(
            to_history_rows(clicks.filter(day_filter), inviews.filter(day_filter))
        )
    return history.read()


def event_json_decode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse click and exposure messages into columns. If ``strict``, fail on malformed ones."""
    records = read_table(spark, data_dir, "broker_records")
    return messages.decode_events(
        records.filter(F.col("topic").isin(CLICK, INVIEW)), strict=strict
    )


def broker_time_range_read(
    spark: SparkSession, data_dir: str, days: int = 3, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Batch-read all topics from each partition's first offset within the last ``days`` days."""
    records = read_table(spark, data_dir, "broker_records")
    offsets = messages.first_offsets(records, F.lit(days_before(as_of_ms, days)))
    return messages.filter_from_offsets(records, offsets)
