"""Video watch time and the click weights derived from it.

Player reports provide the duration of most views. Without a report, watch time is inferred from the
inactivity gap after the click: the time until the device's next click or exposure in any feed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.interactions import (
    CLICK,
    PAIR_KEYS,
    is_kind,
    compute_pair_weights,
)
from feedlens.operators.lookups import Lookup
from feedlens.workspace import materialize

# A view of this duration has the same weight as a plain click.
TYPICAL_WATCH_MS = 30_000
# Events are sorted within time buckets, and only each bucket's first enters the per-device window,
# so a placeholder device ID cannot overload a task. The bucket size does not affect results.
_TIME_BUCKET_MS = 10_000


def _with_next_timestamp(events: DataFrame) -> DataFrame:
    """Add ``next_ts``, the device's next strictly greater ``ts``, with no limit on the gap."""
    ts = F.col("ts")
    bucket_keys = ["device_id", "stretch"]
    bucketed = events.withColumn("stretch", F.floor(ts / _TIME_BUCKET_MS))
    next_bucket_ts = F.lead(F.min(ts)).over(
        Window.partitionBy("device_id").orderBy("stretch")
    )
    next_buckets = bucketed.groupBy(*bucket_keys).agg(
        next_bucket_ts.alias("next_opening")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(ts.desc())
    next_in_bucket = F.min(ts).over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    next_ts = F.coalesce(next_in_bucket, "next_opening").alias("next_ts")
    return bucketed.join(next_buckets, bucket_keys).select(*events.columns, next_ts)


def infer_click_watch_time(events: DataFrame) -> DataFrame:
    """Return the clicks from all feeds, with ``watch_ms`` inferred from the gap to the next event.

    The device may be idle after the last event of a visit. For such clicks, and clicks without a
    ``visit_token``, the watch time is ``TYPICAL_WATCH_MS`` unless the gap is shorter.
    """
    visit_keys = ["device_id", "visit_token"]
    events = materialize(
        events.select(*PAIR_KEYS, "visit_token", "kind", "ts").distinct(), "events"
    )
    visit_ends = Lookup(
        events.groupBy(*visit_keys).agg(F.max("ts").alias("visit_end")),
        visit_keys,
        "visit-ends",
    )
    clicks = _with_next_timestamp(events).filter(is_kind(CLICK))
    gap_ms = F.col("next_ts") - F.col("ts")
    max_watch_ms = F.when(F.col("ts") < F.col("visit_end"), gap_ms).otherwise(
        TYPICAL_WATCH_MS
    )
    joined = visit_ends.join(clicks, spread_by=["ts"], how="left", hot_in=events)
    return joined.select(
        *PAIR_KEYS, "ts", F.least(gap_ms, max_watch_ms).alias("watch_ms")
    )


def get_max_play_durations(reports: DataFrame) -> DataFrame:
    """Return the maximum ``played_ms`` per device and video, capping loops at the video length."""
    video_length_ms = F.when(F.col("length_ms") > 0, F.col("length_ms"))
    return (
        reports.filter(F.col("played_ms") >= 0)
        .groupBy("device_id", "newsid")
        .agg(F.max(F.least("played_ms", video_length_ms)).alias("played_ms"))
    )


def watch_score(watch_ms: Column) -> Column:
    """Score watch time on a log scale: 0.2 for one second or less, and 1 for a typical view."""
    seconds = F.greatest(watch_ms / 1000, F.lit(1.0))
    return F.log1p(seconds) / math.log1p(TYPICAL_WATCH_MS / 1000)


def compute_watch_time_pair_weights(
    events: DataFrame, feed: str, as_of_ms: int, reports: DataFrame | None = None
) -> DataFrame:
    """Compute pair weights for ``feed``, scaling clicks by the longest view's :func:`watch_score`.

    ``events`` must cover all feeds and have a ``kind`` and a numeric ``ts``. ``reports`` holds the
    player reports. Exposure weights are unchanged.
    """
    in_feed = F.col("feed") == feed
    watch_times = infer_click_watch_time(events).filter(in_feed).groupBy(*PAIR_KEYS)
    watch_times = watch_times.agg(F.max("watch_ms").alias("watch_ms"))
    if reports is not None:
        with_reports = watch_times.join(
            get_max_play_durations(reports), ["device_id", "newsid"], "left"
        )
        watch_times = with_reports.select(
            *PAIR_KEYS, F.coalesce("played_ms", "watch_ms").alias("watch_ms")
        )
    click_weight = F.col("click_weight") * watch_score(F.col("watch_ms"))
    pairs = compute_pair_weights(events.filter(in_feed), as_of_ms).join(
        watch_times, PAIR_KEYS, "left"
    )
    return pairs.select(*PAIR_KEYS, click_weight.alias("click_weight"), "inview_weight")
