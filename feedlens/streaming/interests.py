"""Streaming interaction history and category interest from the click and exposure topics."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.affinity import decayed_weight
from feedlens.operators.content import NEWS, extract_item_features
from feedlens.operators.interactions import is_valid_event, usable_events
from feedlens.operators.lookups import Lookup
from feedlens.operators.messages import MESSAGE_KEYS, with_event_fields
from feedlens.sources.stored_tables import KeyedTable
from feedlens.streaming.sinks import Destination, StreamingResult, make_sum_reducer

_LATEST_SCHEMA = (
    "kind string, device_id string, newsid string, last_ts bigint, messages bigint"
)
_INTEREST_SCHEMA = (
    "device_id string, category string, articles bigint, click_weight double"
)
_INTEREST_KEYS = ["device_id", "category"]


def _to_interactions(events: DataFrame) -> DataFrame:
    return usable_events(events).select(
        F.col("topic").alias("kind"),
        "device_id",
        "newsid",
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("messages"),
    )


def _filter_invalid_messages(events: DataFrame) -> DataFrame:
    return events.where(~is_valid_event()).select(
        *MESSAGE_KEYS, "malformed", "msg_value"
    )


def _reduce_interactions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "device_id", "newsid").agg(
        F.max("last_ts").alias("last_ts"), F.sum("messages").alias("messages")
    )


def latest_interactions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the result table that :func:`start_latest_interactions` writes under ``output``."""
    return KeyedTable(spark, f"{output}/result", _LATEST_SCHEMA, _reduce_interactions)


def start_latest_interactions(
    messages: DataFrame, destination: Destination
) -> StreamingResult:
    """Start a query tracking the latest timestamp and message count per topic, device and article.

    Keys never expire, so the history is stored in the table rather than the state store. Invalid
    messages are written to the dead-letter table ``unusable``.
    """
    # The raw payload dominates row size, so retain it only for invalid messages.
    events = with_event_fields(
        messages.select(*MESSAGE_KEYS, "msg_value"), "msg_value"
    ).withColumn("msg_value", F.when(~is_valid_event(), F.col("msg_value")))
    table = latest_interactions_table(messages.sparkSession, destination.output)
    dead_letters = destination.table(
        "unusable", _filter_invalid_messages(events), MESSAGE_KEYS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.persist()
        try:
            dead_letters.upsert(_filter_invalid_messages(batch), batch_id)
            return table.apply_batch(
                _reduce_interactions(_to_interactions(batch)), batch_id
            )
        finally:
            batch.unpersist()

    return StreamingResult(destination.start(events, process_batch), table.read)


def _track_latest_clicks(clicks: DataFrame) -> DataFrame:
    """Emit each newer ``last_ts`` per device and article, with ``previous_ts`` (initially null)."""
    key_cols = ["device_id", "newsid"]

    def preaggregate_max_ts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(key_cols).aggregate(
                [("ts", "max")]
            ).to_batches()

    def update_state(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState):
        last_ts = int(max(frame["ts_max"].max() for frame in frames))
        (previous_ts,) = state.getOption or (None,)
        if previous_ts is None or last_ts > previous_ts:
            state.update((last_ts,))
            yield pd.DataFrame(
                [dict(zip(key_cols, key), last_ts=last_ts, previous_ts=previous_ts)]
            )

    return (
        clicks.select(*key_cols, "ts")
        .mapInArrow(
            preaggregate_max_ts, "device_id string, newsid string, ts_max bigint"
        )
        .groupBy(*key_cols)
        .applyInPandasWithState(
            update_state,
            outputStructType="device_id string, newsid string, last_ts bigint, previous_ts bigint",
            stateStructType="last_ts bigint",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def category_interest_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the result table that :func:`start_category_interest` writes under ``output``."""
    return KeyedTable(
        spark, f"{output}/result", _INTEREST_SCHEMA, make_sum_reducer(_INTEREST_KEYS)
    )


def start_category_interest(
    click_messages: DataFrame,
    metadata: DataFrame,
    as_of_ms: int,
    destination: Destination,
) -> StreamingResult:
    """Track clicked ``articles`` and decayed ``click_weight`` per device and news category.

    Clicks are deduplicated to the latest per device and article using streaming state. Each batch
    writes only its deltas, without reading stored totals. Metadata is read once at startup.
    """
    article_categories = extract_item_features(metadata, {NEWS: ["category"]}).select(
        "newsid", F.col("feature").alias("category"), "occurrences"
    )
    category_lookup = Lookup(article_categories, ["newsid"], "categories")
    table = category_interest_table(metadata.sparkSession, destination.output)
    weight, prev_weight = (
        decayed_weight(F.col(ts), as_of_ms) for ts in ("last_ts", "previous_ts")
    )
    weight_delta = F.when(weight == prev_weight, 0.0).otherwise(
        weight - F.zeroifnull(prev_weight)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        # State is committed only if the batch is fully consumed, which a join does not guarantee.
        batch.persist().count()
        try:
            deltas = category_lookup.join(batch, spread_by=["device_id"]).select(
                *_INTEREST_KEYS,
                F.isnull("previous_ts").cast("bigint").alias("articles"),
                (weight_delta * F.col("occurrences")).alias("click_weight"),
            )
            return table.apply_batch(make_sum_reducer(_INTEREST_KEYS)(deltas), batch_id)
        finally:
            batch.unpersist()

    clicks = usable_events(with_event_fields(click_messages, "msg_value"))
    return StreamingResult(
        destination.start(_track_latest_clicks(clicks), process_batch), table.read
    )
