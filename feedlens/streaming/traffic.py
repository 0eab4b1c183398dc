"""Streaming hourly metrics from web and operator logs. Files may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.operators import access_log, geolocation
from feedlens.streaming.sinks import (
    Destination,
    StreamingResult,
    start_upsert,
    start_upsert_with_summary,
)


def _hourly_counts(
    requests: DataFrame, keys: list[str], count_col: str, max_lateness: str | None
) -> DataFrame:
    """Count requests by UTC hour and ``keys``. Without ``max_lateness``, state is never evicted."""
    if max_lateness:
        requests = requests.withWatermark("requested_at", max_lateness)
    return (
        requests.groupBy(F.window("requested_at", "1 hour"), *keys)
        .agg(F.count("*").alias(count_col))
        .select(F.col("window.start").alias("hour_start"), *keys, count_col)
    )


def start_hourly_visitors(
    lines: DataFrame, destination: Destination, max_lateness: str | None = None
) -> StreamingResult:
    """Maintain hourly page views (``pv``) and exact unique visitors (``uv``) from an access log.

    State is keyed by hour and visitor, which spreads a high-traffic hour across all tasks.
    """

    def aggregate_by_hour(visitors: DataFrame) -> DataFrame:
        return visitors.groupBy("hour_start").agg(
            F.sum("pv").alias("pv"), F.count("*").alias("uv")
        )

    views_per_visitor = _hourly_counts(
        access_log.parse_requests(lines), ["ip"], "pv", max_lateness
    )
    return start_upsert_with_summary(
        views_per_visitor,
        ["hour_start", "ip"],
        aggregate_by_hour,
        ["hour_start"],
        destination,
    )


def start_region_visits(
    lines: DataFrame,
    ip_index: geolocation.IpRangeIndex,
    destination: Destination,
    max_lateness: str | None = None,
) -> StreamingResult:
    """Maintain operator log ``visits`` by hour and location, skipping rows with no timestamp or city."""
    request_time = geolocation.parse_request_time(F.col("line"))
    requests = lines.withColumn("requested_at", evaluate_once(request_time)).filter(
        F.isnotnull("requested_at")
    )
    geolocated_df = geolocation.geolocate_requests(requests, ip_index).filter(
        F.isnotnull("city")
    )
    visits = _hourly_counts(
        geolocated_df, geolocation.LOCATION_COLUMNS, "visits", max_lateness
    )
    return start_upsert(
        visits, ["hour_start", *geolocation.LOCATION_COLUMNS], destination
    )
