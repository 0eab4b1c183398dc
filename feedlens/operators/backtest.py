"""Backtest affinity scores by measuring how well historical scores rank subsequent clicks."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.affinity import score_sort_key
from feedlens.functions.times import day_start_millis
from feedlens.operators import scoring
from feedlens.operators.content import FEATURE_TYPES, NEWS
from feedlens.operators.interactions import (
    CLICK,
    INVIEW,
    PAIR_KEYS,
    is_kind,
    compute_pair_weights,
)
from feedlens.operators.sequences import with_running_sums
from feedlens.workspace import materialize, materialize_with_metrics, run_concurrently

_NEWS_TYPES = {NEWS: FEATURE_TYPES[NEWS]}
_SCORER_KEYS = ["feature_type", "metric"]
# Scores are sorted in log-scale blocks, this many per power of two, to avoid a single-task sort.
_BLOCKS_PER_DOUBLING = 1024


def _metrics() -> dict[str, Column]:
    return {
        "cs": scoring.click_share(),
        "ck": scoring.click_through(),
        "cs_smooth": scoring.smooth_click_share(),
        "ck_smooth": scoring.smooth_click_through(),
    }


def _build_test_examples(events: DataFrame, is_train: Column) -> DataFrame:
    """Return device-item pairs with an impression and no training events, labelled ``clicked``."""
    return (
        events.groupBy(*PAIR_KEYS)
        .agg(
            F.bool_or(is_kind(CLICK)).alias("clicked"),
            (F.bool_or(is_kind(INVIEW)) & ~F.bool_or(is_train)).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def _count_outcomes_by_score(
    examples: DataFrame, interests: scoring.InterestAggregates
) -> DataFrame:
    """Count ``clicked`` and ``skipped`` examples by their maximum ``score``, where positive."""
    metrics = _metrics()
    return (
        interests.in_items(examples)
        .withColumns(metrics)
        .groupBy("device_id", "newsid", "clicked", "feature_type")
        .agg(*[score_sort_key(F.max(name)).alias(name) for name in metrics])
        .unpivot(["clicked", "feature_type"], list(metrics), "metric", "score")
        .filter(F.col("score") > 0)
        .groupBy(*_SCORER_KEYS, "score")
        .agg(
            F.count_if("clicked").alias("clicked"),
            F.count_if(~F.col("clicked")).alias("skipped"),
        )
    )


def evaluate_auc(
    events: DataFrame, metadata: DataFrame, first_test_day: str
) -> DataFrame:
    """Compute the area under the ROC curve (``auc``) for each news feature type and metric.

    Scores are trained on events that arrived before ``first_test_day``. Test examples are
    device-item pairs first shown on or after that day. Each gets the device's maximum score over
    the article's features, or 0 if there is none.
    """
    spark = events.sparkSession
    is_train = F.col("pday") < first_test_day
    events = events.filter(F.col("feed") == NEWS)
    pair_weights = compute_pair_weights(
        events.filter(is_train), day_start_millis(first_test_day)
    )
    count_exprs = {"examples": F.count("*"), "positives": F.count_if("clicked")}
    (examples, totals), interests = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            _build_test_examples(events, is_train), "examples", **count_exprs
        ),
        lambda: scoring.InterestAggregates(pair_weights, metadata, _NEWS_TYPES),
    )
    outcomes = materialize(_count_outcomes_by_score(examples, interests), "outcomes")
    block_id = F.floor(F.log2("score") * _BLOCKS_PER_DOUBLING)
    ranked = with_running_sums(
        outcomes, _SCORER_KEYS, block_id, ["score"], {"up_to": F.col("skipped")}
    )
    u_contribution = F.col("clicked") * (F.col("up_to") - F.col("skipped") / 2)
    all_scorers = spark.createDataFrame(
        list(product(FEATURE_TYPES[NEWS], _metrics())), _SCORER_KEYS
    )
    score_stats = ranked.withColumn("beaten", u_contribution).unionByName(
        all_scorers, allowMissingColumns=True
    )

    clicked, skipped, u_statistic = (
        F.zeroifnull(F.sum(name)) for name in ("clicked", "skipped", "beaten")
    )
    positives = float(totals["positives"])
    negatives = float(totals["examples"] - totals["positives"])
    # Mann-Whitney U: each zero-score negative adds 1 per scored positive and 0.5 per unscored (tie).
    u_statistic += (negatives - skipped) * (clicked + (positives - clicked) / 2)
    return score_stats.groupBy(*_SCORER_KEYS).agg(
        *[F.lit(totals[name]).cast("bigint").alias(name) for name in count_exprs],
        (clicked + skipped).alias("scored"),
        F.try_divide(u_statistic, F.lit(positives * negatives)).alias("auc"),
    )
