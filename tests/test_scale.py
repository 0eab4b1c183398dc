"""Tests for physical plan properties that keep jobs efficient on large, skewed data."""

import json
import re

import pytest
from pyspark.sql import functions as F

from feedlens.operators import content
from feedlens.operators.lookups import Lookup
from feedlens.operators.scoring import InterestAggregates
from feedlens.operators.sequences import with_running_sums_per_file
from feedlens.settings import LINES_PER_BLOCK, MAX_BROADCAST_BYTES, ROWS_PER_SALT
from tests.support import (
    QUERIES,
    assert_matches_reference_sql,
    make_df,
    collect_rows,
    with_settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def get_shuffled_columns(plans):
    """Return the set of input column names for each shuffle in the formatted plans."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plans, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("broker_time_range_read", "GreaterThanOrEqual(msg_offset,5)"),
        ("cell_row_get", "EqualTo(row_key,rk0001)"),
        ("cell_family_scan", "LessThan(col_family,2)"),
        ("cell_row_range_scan", "LessThanOrEqual(row_key,rk002)"),
    ],
)
def test_key_predicates_are_pushed_down(spark, odd_dir, plans_behind, name, pushed):
    assert pushed in plans_behind(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        (100_000, "BroadcastHashJoin"),
        (10_000, "ShuffledHashJoin"),
        (1000, "SortMergeJoin"),
    ],
)
def test_lookup_size_determines_join_strategy(spark, plans_behind, limit, join):
    with with_settings(spark, {MAX_BROADCAST_BYTES.key: str(limit)}):
        lookup = Lookup(spark.range(1000), ["id"], "numbers")
    joined_df = lookup.join(spark.range(500, 5000), spread_by=["id"])
    assert join in plans_behind(joined_df)
    assert joined_df.count() == 500


def test_non_broadcast_stream_join_distributes_hot_key(spark, tmp_path):
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    spark.range(5000).select("id", skewed_key).write.parquet(f"{tmp_path}/facts")
    facts_df = spark.readStream.schema("id bigint, key bigint").parquet(
        f"{tmp_path}/facts"
    )
    batch_metrics = []

    def record_metrics(batch_df, batch_id):
        batch_metrics.append(
            (
                max_partition_fraction(batch_df),
                *batch_df.agg(F.count("*"), F.count("one")).first(),
            )
        )

    with with_settings(spark, MANY_PARTITIONS_CONF | {MAX_BROADCAST_BYTES.key: "0"}):
        lookup = Lookup(
            spark.range(1000).selectExpr("id AS key", "1 AS one"), ["key"], "numbers"
        )
        writer = lookup.join(facts_df, ["id"], "left").writeStream.foreachBatch(
            record_metrics
        )
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        writer.start().awaitTermination()
    ((max_fraction, row_count, matched_count),) = batch_metrics
    assert max_fraction < 0.5
    assert (row_count, matched_count) == (5000, 4600)


def test_skewed_device_is_salted_across_partitions(spark):
    row_id = F.col("id")
    device_id = F.when(row_id % 3 > 0, (row_id % 1000).cast("string")).otherwise(
        "placeholder"
    )
    items_df = spark.range(6000).withColumns(
        {"feed": F.lit("news"), "newsid": row_id.cast("string")}
    )
    pairs_df = items_df.withColumns(
        {
            "device_id": device_id,
            "click_weight": F.lit(1.0),
            "inview_weight": F.lit(1.0),
        }
    )
    lines_df = items_df.withColumn(
        "line", F.format_string('{"id":"%d","tag":["t%d"]}', row_id, row_id)
    )
    with with_settings(spark, MANY_PARTITIONS_CONF | {ROWS_PER_SALT.key: "100"}):
        sums_df = InterestAggregates(
            pairs_df.drop("id"), lines_df.select("feed", "line")
        ).per_device()
        assert max_partition_fraction(sums_df) < 0.2
        assert sums_df.agg(F.count("*"), F.max("device_click_weight")).first() == (
            6000,
            2000,
        )


def test_running_sum_over_large_file_is_distributed(spark):
    lines_df = spark.range(20_000).select(
        F.lit(1).alias("file_id"), F.col("id").alias("line_no")
    )
    with with_settings(spark, MANY_PARTITIONS_CONF | {LINES_PER_BLOCK.key: "100"}):
        sums_df = with_running_sums_per_file(lines_df, {"lines": F.lit(1)})
        correct_df = sums_df.filter(F.col("lines") == F.col("line_no") + 1)
        assert max_partition_fraction(correct_df) < 0.2
        assert correct_df.count() == 20_000


@pytest.fixture
def large_lookup(spark):
    """Return a lookup (two rows per key, 10x the broadcast limit) and facts with three hot keys."""
    lookup_df = spark.range(2000).selectExpr(
        "id % 1000 AS key", "nullif(id, 7) AS value"
    )
    key_expr = (
        "CASE WHEN id % 4 > 0 THEN id % 4 + 5 WHEN id > 0 THEN id DIV 4 END AS key"
    )
    with with_settings(spark, {MAX_BROADCAST_BYTES.key: "10000"}):
        return Lookup(lookup_df, ["key"], "numbers"), spark.range(6000).selectExpr(
            "id", key_expr
        )


def test_large_lookup_join_does_not_shuffle_hot_keys(large_lookup):
    lookup, facts_df = large_lookup
    joined_df = lookup.join_mostly_in_place(
        facts_df.withColumn("task", F.spark_partition_id()), ["id"]
    )
    assert collect_rows(joined_df.drop("task")) == collect_rows(
        facts_df.join(lookup.rows, "key")
    )
    key_partitions = collect_rows(
        joined_df.select("key", "task", F.spark_partition_id())
    )
    assert all(
        before == after for key, before, after in key_partitions if key in (6, 7, 8)
    )


def test_partitioned_join_matches_plain_join_and_colocates_rows(large_lookup):
    lookup, facts_df = large_lookup
    facts_df = facts_df.withColumn("owner", F.col("id") % 11)
    joined_df = lookup.join_partitioned(facts_df, 5, by=["owner"])
    assert collect_rows(joined_df) == collect_rows(facts_df.join(lookup.rows, "key"))
    assert (
        len(set(collect_rows(joined_df.select("owner", F.spark_partition_id())))) == 11
    )


def test_candidate_articles_are_aggregated_and_ranked_without_shuffle(
    spark, odd_dir, plans_behind
):
    result_df = QUERIES["profile_recommendations"](spark, odd_dir)
    plans_behind(result_df)
    assert get_shuffled_columns(plans_behind(result_df)) == [
        {"feed", "feature_type", "feature", "device_id", "cs"},
        {"device_id", "newsid"},
    ]
    assert_matches_reference_sql(result_df, odd_dir, "profile_recommendations")


def test_backtest_does_not_shuffle_device_feature_rows(spark, odd_dir, plans_behind):
    result_df = QUERIES["profile_score_backtest"](spark, odd_dir)
    shuffles = get_shuffled_columns(plans_behind(result_df))
    assert shuffles and not any(
        {"device_id", "feature"} <= columns for columns in shuffles
    )
    assert_matches_reference_sql(result_df, odd_dir, "profile_score_backtest")


def test_packed_features_are_compact_and_round_trip(spark):
    # Synthetic features containing the packed format's delimiters and escape sequences.
    tags = ["", "a", "a", "\x1e", "\x1f\x1f", "\x1b", "\x1b1", "\x1b02", "é😀", ""]
    items = [
        {"id": "odd", "tag": tags, "category": ["", "c\x1b"], "from": "1\x1e"},
        {"id": "blank", "tag": [""], "category": []},
        {"id": "bare", "tag": [None]},
    ]
    lines_df = make_df(
        spark,
        [("news", json.dumps(item)) for item in items],
        "feed string, line string",
    )
    packed_df = content.pack_features(lines_df)
    assert all(
        isinstance(row.bundle, str) and len(row.bundle) < 50
        for row in packed_df.collect()
    )
    features_df = content.with_type_names(
        content.unpack_features(packed_df).drop("feed")
    )
    counts_df = features_df.groupBy(
        *content.ITEM_KEYS, "feature_type", "feature"
    ).count()
    assert collect_rows(counts_df) == collect_rows(
        content.extract_item_features(lines_df)
    )


def test_wide_profiles_shuffle_only_rare_features_above_broadcast_limit(
    spark, sample_dir, plans_behind
):
    with with_settings(
        spark, {MAX_BROADCAST_BYTES.key: "30000", ROWS_PER_SALT.key: "300"}
    ):
        result_df = QUERIES["profile_wide"](spark, sample_dir)
        last_plan = plans_behind(result_df).split("== Physical Plan ==")[-1]
        assert "BroadcastHashJoin Inner" in last_plan
        assert "BroadcastHashJoin LeftAnti" in last_plan
        assert_matches_reference_sql(result_df, sample_dir, "profile_wide")
