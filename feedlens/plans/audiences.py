"""Interest-based queries: audiences, recommendations, segments and predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import format_partition_day, days_before
from feedlens.models import click_odds, co_clicks, lookalikes, segments
from feedlens.operators import audiences, graphs, sketches
from feedlens.operators.content import NEWS
from feedlens.operators.interactions import (
    union_logs,
    interaction_weights,
    pair_weights_from_logs,
)
from feedlens.operators.scoring import InterestAggregates, click_share_scores
from feedlens.plans import inputs
from feedlens.plans.inputs import AS_OF_MS
from feedlens.plans.scores import cs_scores
from feedlens.workspace import run_concurrently

_WEEK_DAYS = 7


def _news_click_sums(
    spark: SparkSession, data_dir: str, as_of_ms: int, by: str
) -> DataFrame:
    pairs = inputs.load_click_pair_weights(spark, data_dir, as_of_ms)
    return InterestAggregates(
        pairs, inputs.read_metadata(spark, data_dir), {NEWS: [by]}
    ).per_device()


def feature_top_audience(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return the top 100 devices by affinity for each feature, for targeted push notifications."""
    return audiences.top_audiences(cs_scores(spark, data_dir, as_of_ms), size=100)


def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct devices exposed to each category, tag, publisher or feature cross."""
    _, inviews = inputs.read_logs(spark, data_dir)
    return sketches.estimate_feature_reach(
        inviews, inputs.read_metadata(spark, data_dir)
    )


def profile_changes(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Compare each device's top news category with its point-in-time value a week earlier."""

    def compute_category_scores(clicks: DataFrame, run_ms: int) -> DataFrame:
        pairs = pair_weights_from_logs(clicks, None, run_ms)
        metadata = inputs.read_metadata(spark, data_dir)
        return click_share_scores(pairs, metadata, {NEWS: ["category"]})

    week_ago_ms = days_before(as_of_ms, _WEEK_DAYS)
    all_clicks = inputs.read_clicks(spark, data_dir)
    historical_clicks = all_clicks.filter(
        F.col("pday") < format_partition_day(week_ago_ms)
    )
    previous, current = run_concurrently(
        spark,
        partial(compute_category_scores, historical_clicks, week_ago_ms),
        partial(compute_category_scores, all_clicks, as_of_ms),
    )
    return audiences.detect_top_category_changes(previous, current)


def profile_recommendations(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Recommend ten active, unseen articles per device by matching its interests to the newest."""
    clicks, inviews = inputs.read_logs(spark, data_dir)
    metadata = inputs.read_metadata(spark, data_dir)
    return audiences.recommend_by_interest(clicks, inviews, metadata, as_of_ms)


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten articles per device by co-clicks, holding out its last click for evaluation."""
    news_clicks = inputs.read_clicks(spark, data_dir).filter(F.col("feed") == NEWS)
    clicks = interaction_weights(news_clicks, None, AS_OF_MS)
    return co_clicks.recommend_by_co_clicks(co_clicks.exclude_holdout_clicks(clicks))


def click_prediction(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS, training_days: int = 7
) -> DataFrame:
    """Predict the click probability of each news exposure in the last week.

    The regression model is trained on examples from the ``training_days`` before that week.
    """
    clicks, inviews = inputs.read_logs(spark, data_dir)
    metadata = inputs.read_metadata(spark, data_dir)
    cutoff_ms = days_before(as_of_ms, _WEEK_DAYS)
    return click_odds.predict_clicks(
        clicks, inviews, metadata, cutoff_ms, training_days
    )


def similar_devices(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Find ten lookalikes for each device, based on the tags of the news it clicked."""
    return lookalikes.find_lookalikes(
        _news_click_sums(spark, data_dir, as_of_ms, by="tag")
    )


def device_segments(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Cluster devices into eight audience segments by their mix of clicked news categories."""
    return segments.device_segments(
        _news_click_sums(spark, data_dir, as_of_ms, by="category")
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device IDs that belong to the same user, so their profiles can be merged."""
    return graphs.resolve_identities(union_logs(*inputs.read_logs(spark, data_dir)))


def click_graph_rank(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Rank articles and videos by PageRank over the device-item click graph."""
    clicks = inputs.read_clicks(spark, data_dir)
    return graphs.compute_pagerank(interaction_weights(clicks, None, as_of_ms))
