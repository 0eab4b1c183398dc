"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.evaluation import order_keys_for_sort
from feedlens.functions.times import to_utc_date
from feedlens.operators.access_log import ALL_DAYS
from feedlens.operators.content import (
    ITEM_KEYS,
    pack_features,
    unpack_features,
    with_type_names,
)
from feedlens.operators.interactions import usable_events

# HyperLogLog with 2**13 registers takes at most 8 KB and has a standard error of 1.2%.
_LOG2_REGISTERS = 13
# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Compute the exact ``pv`` and a mergeable HLL sketch of ``visitors`` per UTC ``log_day``."""
    return (
        requests.groupBy(to_utc_date(F.col("requested_at")).alias("log_day"))
        .agg(
            F.count("*").alias("pv"),
            F.hll_sketch_agg("ip", _LOG2_REGISTERS).alias("visitors"),
        )
        .withColumn("log_day", F.col("log_day").cast("string"))
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Return page views and estimated visitors per day, plus a total from the merged sketches."""
    merged = sketches.agg(
        F.lit(ALL_DAYS).alias("log_day"),
        F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"),
        F.hll_union_agg("visitors").alias("visitors"),
    )
    estimate = F.hll_sketch_estimate("visitors").alias("uv_estimate")
    return sketches.unionByName(merged).select("log_day", "pv", estimate)


def estimate_feature_reach(inviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Estimate the number of distinct devices exposed to each feature.

    The log is pre-aggregated to one sketch per item before it is joined to the features.
    """
    viewer_sketches = (
        usable_events(inviews)
        .groupBy(*order_keys_for_sort(ITEM_KEYS))
        .agg(F.hll_sketch_agg("device_id", _LOG2_REGISTERS).alias("viewers"))
    )
    return (
        unpack_features(viewer_sketches.join(pack_features(metadata), ITEM_KEYS))
        .groupBy("feature", "type_no")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("reach_estimate"))
        .transform(with_type_names)
    )


def estimate_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``score_count`` and approximate ``percentiles`` per feed, feature type and metric."""
    group_keys = ["feed", "feature_type", "metric"]
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("score", fractions, _QUANTILE_ACCURACY)
    return (
        scores.groupBy(*group_keys)
        .agg(
            F.count("*").alias("score_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile", "score_estimate"))
        .select(*group_keys, "percentile", "score_count", "score_estimate")
    )
