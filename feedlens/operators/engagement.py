"""Feed engagement metrics: click-through rate by position, visit depth and retention.

All functions take valid events from the click and inview logs. Duplicate events are counted once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.affinity import wilson_lower_bound
from feedlens.functions.text import is_non_empty, parse_unsigned_long
from feedlens.functions.times import DAY_MS
from feedlens.operators.interactions import (
    CLICK,
    DEVICE_KEYS,
    INTERACTION_KEYS,
    INVIEW,
    count_kind,
)

_POSITION_KEYS = ["page_no", "pos"]


def _cast_position_columns(events: DataFrame) -> DataFrame:
    """Cast the page and position columns to integers. Invalid values become null."""
    return events.withColumns(
        {
            name: parse_unsigned_long(F.col(name), 9).cast("int")
            for name in _POSITION_KEYS
        }
    )


def click_rates_by_position(events: DataFrame) -> DataFrame:
    """Compute impressions, clicks and the Wilson lower bound of CTR per feed, page and position.

    This measures position bias: items near the top get more clicks regardless of their content.
    """
    ctr_lower_bound = wilson_lower_bound(F.col("inview_count"), F.col("click_count"))
    return (
        _cast_position_columns(events)
        .select(*INTERACTION_KEYS, "ts", *_POSITION_KEYS)
        .distinct()
        .groupBy("feed", *_POSITION_KEYS)
        .agg(
            count_kind(INVIEW).alias("inview_count"),
            count_kind(CLICK).alias("click_count"),
        )
        .withColumn("click_rate_bound", ctr_lower_bound)
    )


def visit_depth(events: DataFrame) -> DataFrame:
    """Aggregate visits, visits with a click and mean visit duration per feed and ``last_page``.

    A visit groups a device's events by ``visit_token``. Events without a token are excluded.
    """
    visits = (
        _cast_position_columns(events)
        .filter(is_non_empty(F.col("visit_token")))
        .groupBy(*DEVICE_KEYS, "visit_token")
        .agg(
            F.max("page_no").alias("last_page"),
            count_kind(CLICK).alias("clicks"),
            ((F.max("ts") - F.min("ts")) / 1000).alias("seconds"),
        )
    )
    return visits.groupBy("feed", "last_page").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("clicks") > 0).alias("visits_with_click"),
        F.avg("seconds").alias("mean_seconds"),
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute device retention by ``days_later`` for each cohort first active on a UTC ``first_day``.

    Events are deduplicated to one row per device and day before the window functions run.
    """
    day, cohort_day = F.col("day"), F.col("first")
    cohort_size = F.max("devices").over(Window.partitionBy("feed", "first_day"))
    return (
        events.select(
            *DEVICE_KEYS, F.floor(F.col("ts") / DAY_MS).cast("int").alias("day")
        )
        .distinct()
        .withColumn("first", F.min(day).over(Window.partitionBy("device_id", "feed")))
        .groupBy(
            "feed",
            F.date_from_unix_date(cohort_day).cast("string").alias("first_day"),
            (day - cohort_day).alias("days_later"),
        )
        .agg(F.count("*").alias("devices"))
        .withColumn("retained_share", F.col("devices") / cohort_size)
    )
