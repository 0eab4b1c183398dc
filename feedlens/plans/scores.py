"""Queries for each pipeline step from raw logs to affinity scores, without top-N limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import (
    previous_partition_day,
    format_partition_day,
    days_before,
)
from feedlens.operators import backtest, interactions, scoring, sketches
from feedlens.operators.content import FEATURE_TYPES, NEWS
from feedlens.operators.scoring import (
    DEVICE_FEATURE_KEYS,
    FEATURE_KEYS,
    InterestAggregates,
)
from feedlens.plans import inputs
from feedlens.plans.inputs import AS_OF_MS
from feedlens.sources.tables import read_table


def _build_interests(
    spark: SparkSession, data_dir: str, as_of_ms: int
) -> InterestAggregates:
    pair_weights = inputs.pairs(spark, data_dir, as_of_ms)
    return InterestAggregates(pair_weights, inputs.read_metadata(spark, data_dir))


def interaction_weights(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Compute the time-decayed weight per device, item and event type that all scores use."""
    return interactions.interaction_weights(
        *inputs.read_logs(spark, data_dir), as_of_ms
    )


def device_pv_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clicked and exposed items per device and feed."""
    return interactions.count_items_per_device(inputs.pairs(spark, data_dir, AS_OF_MS))


def device_feature_totals(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Sum each device's decayed clicks and exposures per feature, and clicks per feature type."""
    return _build_interests(spark, data_dir, as_of_ms).per_device()


def feature_totals(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Compute decayed clicks and exposures, cohort clicks and the click-rate bound per feature."""
    totals = _build_interests(spark, data_dir, as_of_ms).per_feature()
    return totals.select(
        *FEATURE_KEYS,
        F.col("feature_click_weight").alias("click_weight"),
        F.col("feature_inview_weight").alias("inview_weight"),
        "clickers",
        "cohort_click_weight",
        "click_rate_bound",
    ).fillna(0.0)


def cs_scores(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Score each device's click share for a feature relative to all devices that clicked it."""
    pair_weights = inputs.load_click_pair_weights(spark, data_dir, as_of_ms)
    return scoring.click_share_scores(
        pair_weights, inputs.read_metadata(spark, data_dir)
    )


def cs_smooth_scores(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Compute click-share scores smoothed toward the cohort's share with three pseudo-clicks."""
    pair_weights = inputs.load_click_pair_weights(spark, data_dir, as_of_ms)
    totals = InterestAggregates(
        pair_weights, inputs.read_metadata(spark, data_dir)
    ).clicked()
    return totals.select(
        *DEVICE_FEATURE_KEYS, scoring.smooth_click_share().alias("cs_smooth")
    )


def ck_scores(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Score each device's click rate per clicked and exposed feature relative to all devices."""
    totals = (
        _build_interests(spark, data_dir, as_of_ms)
        .clicked()
        .filter(scoring.is_exposed())
    )
    return totals.select(*DEVICE_FEATURE_KEYS, scoring.click_through().alias("ck"))


def ck_prior_scores(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = AS_OF_MS,
    prior_day: str | None = None,
) -> DataFrame:
    """Compute news click-through scores, adding each feature's ``prior_day`` average to the clicks.

    ``prior_day`` defaults to the day before the as-of time.
    """
    prior_day = prior_day or previous_partition_day(as_of_ms)
    priors = scoring.daily_priors(
        read_table(spark, data_dir, "feature_prior"), prior_day
    )
    interests = InterestAggregates(
        inputs.pairs(spark, data_dir, as_of_ms),
        inputs.read_metadata(spark, data_dir),
        {NEWS: FEATURE_TYPES[NEWS]},
    )
    exposed = interests.clicked_or_exposed(priors).filter(scoring.is_exposed())
    ck = scoring.prior_click_through().alias("ck")
    return exposed.select("feature_type", "device_id", "feature", "prior", ck)


def profile_wide(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return all three scores per clicked and exposed feature as columns for a ranking model."""
    totals = (
        _build_interests(spark, data_dir, as_of_ms)
        .clicked()
        .filter(scoring.is_exposed())
    )
    return totals.select(
        *DEVICE_FEATURE_KEYS,
        scoring.click_share().alias("cs"),
        scoring.click_through().alias("ck"),
        scoring.smooth_click_share().alias("cs_smooth"),
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Estimate ``cs`` and ``ck`` percentiles per feature type, for thresholds and drift checks."""
    totals = _build_interests(spark, data_dir, as_of_ms).clicked()
    scores = scoring.unpivot_scores(
        totals, cs=scoring.click_share(), ck=scoring.click_through()
    )
    return sketches.estimate_score_quantiles(scores, percentiles=(10, 50, 90, 99))


def profile_score_backtest(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS, test_days: int = 7
) -> DataFrame:
    """Evaluate each score's AUC on news clicks, holding out the last ``test_days`` days."""
    first_test_day = format_partition_day(days_before(as_of_ms, test_days))
    events = inputs.read_events(spark, data_dir)
    metadata = inputs.read_metadata(spark, data_dir)
    return backtest.evaluate_auc(events, metadata, first_test_day)
