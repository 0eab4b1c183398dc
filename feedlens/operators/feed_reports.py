"""Reports on the raw click and exposure logs: audiences, traffic, click rates and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.affinity import wilson_lower_bound
from feedlens.functions.text import is_non_empty
from feedlens.functions.times import HOUR_MS, to_utc_date
from feedlens.operators.content import ITEM_KEYS, parse_valid_lines
from feedlens.operators.interactions import (
    CLICK,
    DEVICE_KEYS,
    INVIEW,
    PAIR_KEYS,
    union_logs,
    count_kind,
    has_ids,
    has_valid_timestamp,
    is_kind,
    usable_events,
)
from feedlens.operators.ranking import number_rows

_QUALITY_CATEGORIES = ("missing_id", "bad_ts", "unknown_item", "unexposed", "good_rows")


def _select_devices(log: DataFrame) -> DataFrame:
    return log.select(*DEVICE_KEYS).filter(is_non_empty(F.col("device_id")))


def active_devices(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Return the distinct devices per feed that appear in either log."""
    return _select_devices(clicks).union(_select_devices(inviews)).distinct()


def find_audience_overlap(log: DataFrame, feed: str, other_feed: str) -> DataFrame:
    """Return the devices that appear in both feeds, using one pass instead of a self-join."""
    in_feed = [F.bool_or(F.col("feed") == name) for name in (feed, other_feed)]
    return (
        _select_devices(log)
        .filter(F.col("feed").isin(feed, other_feed))
        .groupBy("device_id")
        .agg((in_feed[0] & in_feed[1]).alias("in_both"))
        .filter("in_both")
        .select("device_id")
    )


def rank_item_counts(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Count rows per log and item, with a global rank (``place``) by descending ``row_count``."""
    counts = (
        union_logs(clicks, inviews)
        .filter(is_non_empty(F.col("newsid")))
        .groupBy("kind", "newsid")
        .agg(F.count("*").alias("row_count"))
    )
    return number_rows(counts, [F.desc("row_count"), "kind", "newsid"], "place")


def compute_click_delays(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Compute row counts and the delay from first exposure to first click per device-item pair.

    Only pairs present in both logs are returned. Aggregating the union takes one shuffle and
    avoids join fan-out on duplicate rows.
    """
    first_click, first_inview = (
        F.min(F.when(is_kind(k), F.col("ts"))) for k in (CLICK, INVIEW)
    )
    return (
        usable_events(union_logs(clicks, inviews))
        .groupBy(*PAIR_KEYS)
        .agg(
            count_kind(CLICK).alias("click_rows"),
            count_kind(INVIEW).alias("inview_rows"),
            (first_click - first_inview).alias("delay_ms"),
        )
        .filter(F.col("delay_ms").isNotNull())
    )


def compute_item_click_rates(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Compute distinct ``viewers``, ``clickers`` and the click rate's Wilson bound per item."""
    return (
        usable_events(union_logs(clicks, inviews))
        .select(*PAIR_KEYS, "kind")
        .distinct()
        .groupBy(*ITEM_KEYS)
        .agg(count_kind(INVIEW).alias("viewers"), count_kind(CLICK).alias("clickers"))
        .withColumn(
            "click_rate_bound", wilson_lower_bound(F.col("viewers"), F.col("clickers"))
        )
    )


def aggregate_hourly_traffic(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Count exposures, clicks and devices per feed and UTC hour, deduplicating resent events."""
    hour = F.col("hour")
    return (
        usable_events(union_logs(clicks, inviews))
        .select(*PAIR_KEYS, "kind", "ts")
        .distinct()
        .groupBy(*DEVICE_KEYS, F.floor(F.col("ts") / HOUR_MS).alias("hour"))
        .agg(count_kind(INVIEW).alias("inviews"), count_kind(CLICK).alias("clicks"))
        .groupBy("feed", "hour")
        .agg(
            to_utc_date(F.timestamp_millis(hour * HOUR_MS))
            .cast("string")
            .alias("event_date"),
            (hour % 24).cast("int").alias("event_hour"),
            F.sum("inviews").alias("inview_count"),
            F.sum("clicks").alias("click_count"),
            F.count("*").alias("devices"),
            F.try_divide(F.sum("clicks"), F.sum("inviews")).alias("click_rate"),
        )
        .drop("hour")
    )


def summarize_log_quality(
    clicks: DataFrame, inviews: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count rows by data quality category for each log, feed and arrival day.

    A row that profiles cannot use is classified by the first check it fails: missing id
    (``missing_id``), invalid timestamp (``bad_ts``), item without metadata (``unknown_item``), or
    click without an exposure (``unexposed``). Rows are pre-aggregated before each join to avoid
    skew from hot devices or items.
    """
    report_keys = ["kind", "feed", "pday"]
    fault, row_count = F.col("fault"), F.col("rows")

    def count_by_fault(log: DataFrame, keys: list[str]) -> DataFrame:
        row_fault = F.when(~has_ids(), "missing_id").when(
            ~has_valid_timestamp(), "bad_ts"
        )
        return log.groupBy(*keys, "pday", row_fault.alias("fault")).agg(
            F.count("*").alias("rows")
        )

    exposed_pairs = (
        usable_events(inviews)
        .select(*PAIR_KEYS, F.lit(True).alias("exposed"))
        .distinct()
    )
    known_items = (
        parse_valid_lines(metadata)
        .select(*ITEM_KEYS, F.lit(True).alias("known"))
        .distinct()
    )
    click_counts = (
        count_by_fault(clicks, PAIR_KEYS)
        .join(exposed_pairs, PAIR_KEYS, "left")
        .withColumn(
            "fault", F.coalesce(fault, F.when(F.col("exposed").isNull(), "unexposed"))
        )
        .groupBy(*ITEM_KEYS, "pday", "fault")
        .agg(F.sum(row_count).alias("rows"))
    )
    category = (
        F.when(fault.isin("missing_id", "bad_ts"), fault)
        .when(F.col("known").isNull(), "unknown_item")
        .otherwise(F.coalesce(fault, F.lit("good_rows")))
    )
    category_counts = [
        F.sum(F.when(category == c, row_count).otherwise(0)).alias(c)
        for c in _QUALITY_CATEGORIES
    ]
    return (
        union_logs(click_counts, count_by_fault(inviews, ITEM_KEYS))
        .join(known_items, ITEM_KEYS, "left")
        .groupBy(*report_keys)
        .agg(F.sum(row_count).alias("total_rows"), *category_counts)
    )
