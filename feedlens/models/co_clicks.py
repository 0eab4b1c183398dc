"""Collaborative filtering on co-clicks, using implicit matrix factorization (Hu et al., 2008).

The input has one row per ``device_id`` and clicked ``newsid``, with its ``last_ts``. The model is
trained on every click. Candidates are then retrieved by equi-joining each device to buckets of
articles (``shelf``): those for its strongest factors, the day of its latest click, and all time.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import DAY_MS
from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import (
    number_rows,
    number_rows_per_group,
    top_n_per_group,
)
from feedlens.operators.sequences import explode_range
from feedlens.operators.skew import estimate_task_count
from feedlens.workspace import materialize, run_concurrently

_CLICK_KEY = ["device_id", "newsid"]
_ALS_PARAMS = {"rank": 8, "maxIter": 4, "regParam": 0.1, "alpha": 10.0, "seed": 7}
# Each device and article is bucketed by this many of its largest-magnitude factors.
_NUM_FACTOR_BUCKETS = 2
# News goes stale quickly, so boost articles that were popular on the device's latest click day.
_RECENCY_WEIGHT = 0.3


def select_holdout_clicks(clicks: DataFrame, min_articles: int = 5) -> DataFrame:
    """Select a test set: the latest click of each device with at least ``min_articles`` clicks."""
    latest_newsid = F.max(F.struct("last_ts", "newsid"))["newsid"]
    return (
        clicks.groupBy("device_id")
        .agg(latest_newsid.alias("newsid"), F.count("*").alias("articles"))
        .filter(F.col("articles") >= min_articles)
        .select(*_CLICK_KEY)
    )


def exclude_holdout_clicks(clicks: DataFrame) -> DataFrame:
    """Return the training set: all clicks except those from :func:`select_holdout_clicks`."""
    return clicks.join(select_holdout_clicks(clicks), _CLICK_KEY, "left_anti")


def _summarize_clicks(clicks: DataFrame, id_col: str) -> Lookup:
    """Compute ``clicks``, the ``latest`` click time and a 1-based ``number`` per ``id_col``."""
    aggs = F.count("*").alias("clicks"), F.max("last_ts").alias("latest")
    indexed = number_rows(clicks.groupBy(id_col).agg(*aggs), [id_col], "number")
    return Lookup(indexed, [id_col], "numbered")


def _fit_factors(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and add ``factors`` to the device and article rows of :func:`_summarize_clicks`."""
    spark = clicks.sparkSession
    devices, articles = run_concurrently(
        spark,
        lambda: _summarize_clicks(clicks, "device_id"),
        lambda: _summarize_clicks(clicks, "newsid"),
    )
    user_clicks = devices.join(clicks, ["newsid"]).select(
        F.col("number").alias("user"), "newsid"
    )
    ratings = articles.join(user_clicks, ["user"], hot_in=clicks).withColumn(
        "rating", F.lit(1.0)
    )
    num_blocks = estimate_task_count(spark, clicks.count())
    als = ALS(implicitPrefs=True, itemCol="number", **_ALS_PARAMS).setNumBlocks(
        num_blocks
    )
    model = als.fit(ratings)
    return tuple(
        materialize(
            summary.rows.join(factors.toDF("number", "factors"), "number"), "factors"
        )
        for summary, factors in (
            (devices, model.userFactors),
            (articles, model.itemFactors),
        )
    )


def _factor_buckets() -> Column:
    """Return a (``strength``, ``shelf``) struct for each of a row's largest-magnitude factors.

    ``strength`` is the magnitude, and ``shelf`` is a bucket key made of the factor index and sign.
    """

    def build_entry(value: Column, index: Column) -> Column:
        bucket = F.concat_ws(" ", F.lit("factor"), index, value > 0)
        return F.struct(
            F.abs(value).cast("double").alias("strength"), bucket.alias("shelf")
        )

    return F.slice(
        F.sort_array(F.transform("factors", build_entry), asc=False),
        1,
        _NUM_FACTOR_BUCKETS,
    )


def _time_buckets(ts_col: str) -> Column:
    return F.array(
        F.lit("always"), F.concat_ws(" ", F.lit("day"), F.floor(F.col(ts_col) / DAY_MS))
    )


def _build_candidate_buckets(clicks: DataFrame, articles: DataFrame) -> Lookup:
    """Build a lookup of articles by bucket and rank, with ``factors`` and daily ``readers``."""
    popularity = (
        clicks.select("newsid", F.explode(_time_buckets("last_ts")).alias("shelf"))
        .groupBy("newsid", "shelf")
        .agg(F.count("*").cast("double").alias("strength"))
        .join(articles.select("newsid", "factors"), "newsid")
    )
    bucketed = popularity.unionByName(
        articles.select("newsid", "factors", F.inline(_factor_buckets()))
    )
    ranked = number_rows_per_group(
        bucketed, ["shelf"], [F.desc("strength"), "newsid"], "place"
    )
    readers = F.when(F.col("shelf").startswith("day"), F.col("strength")).otherwise(0)
    entries = ranked.select(
        "shelf", "place", "newsid", "factors", readers.alias("readers")
    )
    return Lookup(entries, ["shelf", "place"], "shelves")


def _generate_candidates(devices: DataFrame, buckets: Lookup, top_n: int) -> DataFrame:
    """Retrieve and score candidate articles from each of a device's buckets.

    Over-fetches by the device's click count so that ``top_n`` remain after dropping read articles.
    """
    bucket_key = F.explode(
        F.concat(_factor_buckets()["shelf"], _time_buckets("latest"))
    )
    device_buckets = devices.select(
        "device_id",
        "clicks",
        F.col("factors").alias("taste"),
        bucket_key.alias("shelf"),
    )
    ranks = explode_range(device_buckets, F.lit(1), F.col("clicks") + top_n, "place")
    dot_product = sum(
        F.col("taste")[i] * F.col("factors")[i] for i in range(_ALS_PARAMS["rank"])
    )
    score = dot_product + _RECENCY_WEIGHT * F.log1p("readers")
    return buckets.join(ranks, spread_by=["device_id"]).select(
        *_CLICK_KEY, score.alias("score")
    )


def recommend_by_co_clicks(clicks: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` unread articles per device (all, if fewer), ranked by ``item_rank``.

    ``score`` is the dot product of the device and article factors, plus a boost for the article's
    popularity on the day of the device's latest click.
    """
    clicks = materialize(clicks.select(*_CLICK_KEY, "last_ts"), "clicks")
    candidates = clicks.select(*_CLICK_KEY, F.lit(None).cast("double").alias("score"))
    if not clicks.isEmpty():
        devices, articles = _fit_factors(clicks)
        candidates = candidates.unionByName(
            _generate_candidates(
                devices, _build_candidate_buckets(clicks, articles), top_n
            )
        )
    unread = (
        candidates.groupBy(*_CLICK_KEY)
        .agg(F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("read"))
        .filter(~F.col("read"))
    )
    order_by = [F.desc("score"), "newsid"]
    ranked = top_n_per_group(unread, ["device_id"], order_by, top_n, "item_rank")
    return ranked.select("device_id", "item_rank", "newsid", "score")
