"""Validation of click and exposure events, and weighting of device-item pairs.

A log has one row per reported event, with ``feed``, ``device_id``, ``newsid`` and ``ts`` as the app
sent them. Apps resend events and report the same item many times, so events are deduplicated to
the latest one per device and item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.affinity import age_in_days, decayed_weight
from feedlens.functions.evaluation import order_keys_for_sort
from feedlens.functions.text import is_non_empty
from feedlens.functions.times import is_epoch_millis

CLICK = "click"
INVIEW = "inview"
DEVICE_KEYS = ["feed", "device_id"]
PAIR_KEYS = ["feed", "device_id", "newsid"]
INTERACTION_KEYS = ["feed", "kind", "device_id", "newsid"]
HISTORY_SCHEMA = "feed string, kind string, device_id string, newsid string, last_ts bigint, first_pday string"


def has_ids() -> Column:
    """Check whether a raw log row has non-empty device and item ids."""
    return is_non_empty(F.col("device_id")) & is_non_empty(F.col("newsid"))


def has_valid_timestamp() -> Column:
    """Check whether a raw log row's ``ts`` is a valid timestamp in epoch milliseconds."""
    return is_epoch_millis(F.col("ts"))


def is_valid_event() -> Column:
    """Check whether a raw log row has a device id, an item id and a valid timestamp; never null."""
    return has_ids() & has_valid_timestamp()


def is_kind(kind: str) -> Column:
    """Check whether a row from :func:`union_logs` has the given ``kind``."""
    return F.col("kind") == kind


def count_kind(kind: str) -> Column:
    """Return an aggregate expression that counts rows of the given ``kind``."""
    return F.count_if(is_kind(kind))


def usable_events(log: DataFrame) -> DataFrame:
    """Return the valid rows of a log, with ``ts`` cast to bigint."""
    return log.filter(is_valid_event()).withColumn("ts", F.col("ts").try_cast("bigint"))


def union_logs(clicks: DataFrame, inviews: DataFrame | None) -> DataFrame:
    """Union both logs, tagging rows with ``kind``. Return only clicks if ``inviews`` is None."""
    tagged_clicks = clicks.withColumn("kind", F.lit(CLICK))
    if inviews is None:
        return tagged_clicks
    return tagged_clicks.unionByName(
        inviews.withColumn("kind", F.lit(INVIEW)), allowMissingColumns=True
    )


def interaction_weights(
    clicks: DataFrame, inviews: DataFrame | None, as_of_ms: int
) -> DataFrame:
    """Compute the timestamp, age and decayed weight of the latest event per pair and ``kind``."""
    return (
        usable_events(union_logs(clicks, inviews))
        .groupBy(*INTERACTION_KEYS)
        .agg(F.max("ts").alias("last_ts"))
        .withColumn("age_days", age_in_days(F.col("last_ts"), as_of_ms))
        .withColumn("weight", decayed_weight(F.col("last_ts"), as_of_ms))
    )


def latest_weight(kind: str, as_of_ms: int) -> Column:
    """Return an aggregate for the decayed weight of the latest ``kind`` event, or null if none."""
    return decayed_weight(F.max(F.when(is_kind(kind), F.col("ts"))), as_of_ms)


def compute_pair_weights(events: DataFrame, as_of_ms: int) -> DataFrame:
    """Compute ``click_weight`` and ``inview_weight`` per pair, null if there is no such event.

    ``events`` must have a ``kind`` column and a numeric ``ts`` column.
    """
    return events.groupBy(*PAIR_KEYS).agg(
        latest_weight(CLICK, as_of_ms).alias("click_weight"),
        latest_weight(INVIEW, as_of_ms).alias("inview_weight"),
    )


def pair_weights_from_logs(
    clicks: DataFrame, inviews: DataFrame | None, as_of_ms: int
) -> DataFrame:
    """Apply :func:`compute_pair_weights` to the raw logs, giving the input to all profile scores."""
    return compute_pair_weights(usable_events(union_logs(clicks, inviews)), as_of_ms)


def count_items_per_device(pairs: DataFrame) -> DataFrame:
    """Count the distinct items each device clicked (``click_pv``) and was shown (``inview_pv``)."""
    return pairs.groupBy(*DEVICE_KEYS).agg(
        F.count("click_weight").alias("click_pv"),
        F.count("inview_weight").alias("inview_pv"),
    )


def to_history_rows(clicks: DataFrame, inviews: DataFrame) -> DataFrame:
    """Convert valid log rows to the history schema, without deduplicating them."""
    return usable_events(union_logs(clicks, inviews)).select(
        *INTERACTION_KEYS,
        F.col("ts").alias("last_ts"),
        F.col("pday").alias("first_pday")
    )


def reduce_history(history: DataFrame) -> DataFrame:
    """Return the latest timestamp and earliest arrival day for each interaction.

    Row order and duplicates do not affect the result.
    """
    return (
        history.groupBy(*order_keys_for_sort(INTERACTION_KEYS))
        .agg(F.max("last_ts").alias("last_ts"), F.min("first_pday").alias("first_pday"))
        .select(*history.columns)
    )


def history_to_events(history: DataFrame) -> DataFrame:
    """Convert the stored history to events that yield the same weights as the source logs."""
    return history.select(*INTERACTION_KEYS, F.col("last_ts").alias("ts"))
