"""Push audiences, recommendations and interest change detection based on affinity scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.affinity import score_sort_key
from feedlens.operators import content
from feedlens.operators.content import ITEM_KEYS, NEWS
from feedlens.operators.interactions import (
    union_logs,
    pair_weights_from_logs,
    usable_events,
)
from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import top_n_per_group
from feedlens.operators.scoring import FEATURE_KEYS, click_share_scores
from feedlens.operators.skew import HotKeys, estimate_task_count
from feedlens.workspace import materialize, materialize_with_metrics, run_concurrently

_MATCHED_TYPES = {NEWS: ("category", "secondCate", "tag", "from")}


def top_audiences(scores: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` devices by ``cs`` for each feature, with their ``audience_rank``."""
    sort_order = [score_sort_key(F.col("cs")).desc(), "device_id"]
    ranked = top_n_per_group(scores, FEATURE_KEYS, sort_order, size, "audience_rank")
    return ranked.select(*FEATURE_KEYS, "audience_rank", "device_id", "cs")


def detect_top_category_changes(
    previous_scores: DataFrame, current_scores: DataFrame
) -> DataFrame:
    """Compare each device's highest-scoring category in two runs' category scores.

    ``status`` is "new" for a device without previous scores, otherwise "same" or "changed".
    """

    def get_top_categories(scores: DataFrame, prefix: str) -> DataFrame:
        top_category = F.min(F.struct(-score_sort_key(F.col("cs")), "feature", "cs"))
        return scores.groupBy("device_id").agg(
            top_category["feature"].alias(f"{prefix}_category"),
            top_category["cs"].alias(f"{prefix}_cs"),
        )

    status = (
        F.when(F.col("previous_category").isNull(), "new")
        .when(F.col("previous_category") == F.col("current_category"), "same")
        .otherwise("changed")
    )
    return (
        get_top_categories(previous_scores, "previous")
        .join(get_top_categories(current_scores, "current"), "device_id", "right")
        .withColumn("status", status)
    )


def get_latest_active_articles(
    metadata: DataFrame, as_of_ms: int, max_per_feature: int
) -> DataFrame:
    """Return the most recently published, unexpired articles for each feature."""
    articles = metadata.filter(F.col("feed") == NEWS)
    is_active = (F.col("publishTime") <= as_of_ms) & (F.col("expire") > as_of_ms)
    active_articles = content.get_latest_edits(
        articles, ["publishTime", "expire"]
    ).filter(is_active)
    features = content.extract_item_features(articles, _MATCHED_TYPES).join(
        active_articles, ITEM_KEYS
    )
    latest = top_n_per_group(
        features,
        FEATURE_KEYS,
        [F.desc("publishTime"), "newsid"],
        max_per_feature,
        "age",
    )
    return latest.select(*FEATURE_KEYS, "newsid")


def _rank_unseen_items(
    candidates: DataFrame, seen_items: DataFrame, max_per_device: int
) -> DataFrame:
    unseen_items = (
        candidates.select("device_id", "newsid", "cs")
        .unionByName(
            seen_items.withColumn("seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("device_id", "newsid")
        .agg(F.sum("cs").alias("score"), F.bool_or("seen").alias("seen"))
        .filter(F.isnull("seen"))
    )
    sort_order = [score_sort_key(F.col("score")).desc(), "newsid"]
    ranked = top_n_per_group(
        unseen_items, ["device_id"], sort_order, max_per_device, "item_rank"
    )
    return ranked.select("device_id", "item_rank", "newsid", "score")


def recommend_by_interest(
    clicks: DataFrame,
    inviews: DataFrame,
    metadata: DataFrame,
    as_of_ms: int,
    max_per_feature: int = 20,
    max_per_device: int = 10,
) -> DataFrame:
    """Recommend the top active articles that each device has neither clicked nor been shown.

    Each feature contributes its latest articles as candidates. An article's ``score`` for a device
    is the sum of the device's click-share scores over the features that contributed it.

    Scores are partitioned by device before the candidate join, so the much larger join output is
    aggregated and ranked without a shuffle. Only hot devices are spread across partitions.
    """
    spark = clicks.sparkSession

    def materialize_scores() -> tuple[DataFrame, dict]:
        click_shares = click_share_scores(
            pair_weights_from_logs(clicks, None, as_of_ms), metadata, _MATCHED_TYPES
        )
        return materialize_with_metrics(click_shares, "scores", scores=F.count("*"))

    def build_lookup_and_seen_items() -> tuple[Lookup, DataFrame]:
        latest_articles = Lookup(
            get_latest_active_articles(metadata, as_of_ms, max_per_feature),
            FEATURE_KEYS,
            "offers",
        )
        candidate_ids = Lookup(
            latest_articles.rows.select("newsid").distinct(), ["newsid"], "on-offer"
        )
        events = usable_events(union_logs(clicks, inviews)).filter(
            F.col("feed") == NEWS
        )
        seen_candidates = candidate_ids.join(
            events.select("device_id", "newsid"), ["device_id"], "left_semi"
        )
        return latest_articles, materialize(seen_candidates, "seen")

    (scores, metrics), (candidate_lookup, seen) = run_concurrently(
        spark, materialize_scores, build_lookup_and_seen_items
    )
    num_partitions = estimate_task_count(spark, metrics["scores"])

    def rank_partitioned_by_device(
        device_scores: DataFrame, seen_items: DataFrame
    ) -> DataFrame:
        candidates = candidate_lookup.join_partitioned(
            device_scores, num_partitions, by=["device_id"]
        )
        return _rank_unseen_items(
            candidates,
            seen_items.repartition(num_partitions, "device_id"),
            max_per_device,
        )

    hot_devices = HotKeys(
        scores.select("device_id").union(seen.select("device_id")), ["device_id"]
    )
    if not hot_devices:
        return rank_partitioned_by_device(scores, seen)
    (scores, hot_scores), (seen, hot_seen) = map(hot_devices.separate, (scores, seen))
    hot_candidates = candidate_lookup.join(hot_scores, spread_by=["device_id"])
    return rank_partitioned_by_device(scores, seen).union(
        _rank_unseen_items(hot_candidates, hot_seen, max_per_device)
    )
