"""Predict the probability that a device clicks an article it is shown.

An example is a (device, article) pair at the time of its first exposure. Its features are the list
position, the exposure count and historical click-through rates (CTR) by device, article, category
and (device, category). A logistic regression is trained on the last days before the cutoff, using
CTRs from before that training window. This mirrors scoring and prevents an example's own label
from leaking into its features.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import parse_unsigned_long
from feedlens.functions.times import days_before
from feedlens.operators.content import NEWS, get_latest_edits
from feedlens.operators.interactions import (
    CLICK,
    INVIEW,
    union_logs,
    count_kind,
    is_kind,
    usable_events,
)
from feedlens.operators.lookups import Lookup
from feedlens.workspace import materialize_with_metrics, run_concurrently

_RATE_KEYS = {
    "device": ["device_id"],
    "article": ["newsid"],
    "category": ["category"],
    "interest": ["device_id", "category"],
}
# Historical CTRs are smoothed with a prior of this many exposures at the global CTR.
_PRIOR_EXPOSURES = 10
_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-5


def _first_exposure_position() -> Column:
    """Aggregate to the ``page`` and ``position`` of a pair's first exposure (1 if unparseable)."""
    page, position = (
        F.coalesce(parse_unsigned_long(F.col(name), 18), F.lit(1))
        for name in ("page_no", "pos")
    )
    exposure = F.struct("ts", page.alias("page"), position.alias("position"))
    return F.min(F.when(is_kind(INVIEW), exposure))


def _build_examples(
    clicks: DataFrame, inviews: DataFrame, metadata: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Build one row per exposed pair: first exposure time and position, first click and category.

    For a pair first shown before the cutoff, ``exposures`` counts only those before the cutoff.
    """
    past_exposures = F.count_if(is_kind(INVIEW) & (F.col("ts") < cutoff_ms))
    exposures = F.when(past_exposures > 0, past_exposures).otherwise(count_kind(INVIEW))
    events = usable_events(union_logs(clicks, inviews)).filter(F.col("feed") == NEWS)
    pairs = (
        events.groupBy("device_id", "newsid")
        .agg(
            F.min(F.when(is_kind(INVIEW), F.col("ts"))).alias("shown_at"),
            F.min(F.when(is_kind(CLICK), F.col("ts"))).alias("clicked_at"),
            exposures.alias("exposures"),
            _first_exposure_position().alias("place"),
        )
        .filter(F.isnotnull("shown_at"))
        .select("*", "place.page", "place.position")
        .drop("place")
    )
    categories = get_latest_edits(
        metadata.filter(F.col("feed") == NEWS), ["category"]
    ).select("newsid", F.get(F.array_compact("category"), 0).alias("category"))
    return (
        Lookup(categories, ["newsid"], "categories")
        .join(pairs, spread_by=["device_id"], how="left", hot_in=events)
        .fillna({"category": ""})
    )


def _shown_before(timestamp_ms: int) -> Column:
    return F.col("shown_at") < timestamp_ms


def _clicked_before(timestamp_ms: int) -> Column:
    return F.coalesce(
        _shown_before(timestamp_ms) & (F.col("clicked_at") < timestamp_ms), F.lit(False)
    )


def _add_features(
    examples: DataFrame, training_start_ms: int, cutoff_ms: int, global_ctr: float
) -> DataFrame:
    """Return the examples from ``training_start_ms`` onward with the feature array ``signals``."""

    def compute_log_lift(end_ms: int) -> Column:
        scaled_clicks = (
            F.count_if(_clicked_before(end_ms)) / global_ctr + _PRIOR_EXPOSURES
        )
        return F.log(
            scaled_clicks / (F.count_if(_shown_before(end_ms)) + _PRIOR_EXPOSURES)
        )

    def build_lookup(name: str) -> Lookup:
        rates = (
            examples.filter(_shown_before(cutoff_ms))
            .groupBy(*_RATE_KEYS[name])
            .agg(
                compute_log_lift(training_start_ms).alias(f"{name}_for_training"),
                compute_log_lift(cutoff_ms).alias(f"{name}_for_scoring"),
            )
        )
        return Lookup(rates, _RATE_KEYS[name], f"{name}-rates")

    def select_lift(name: str) -> Column:
        training_lift = F.when(_shown_before(cutoff_ms), F.col(f"{name}_for_training"))
        return F.coalesce(
            training_lift.otherwise(F.col(f"{name}_for_scoring")), F.lit(0.0)
        )

    recent = examples.filter(~_shown_before(training_start_ms))
    for rates in run_concurrently(
        examples.sparkSession, *[partial(build_lookup, n) for n in _RATE_KEYS]
    ):
        recent = rates.join(
            recent, spread_by=["device_id", "newsid"], how="left", hot_in=examples
        )
    exposure_features = [F.log1p(name) for name in ("page", "position", "exposures")]
    return recent.withColumn(
        "signals", F.array(*exposure_features, *map(select_lift, _RATE_KEYS))
    )


def _fit_click_probability(training: DataFrame, global_ctr: float) -> Column:
    """Fit the regression and return the click probability as an expression over ``signals``.

    Falls back to the global CTR unless the training set has both positive and negative labels.
    """
    training, metrics = materialize_with_metrics(
        training, "training", lowest=F.min("label"), highest=F.max("label")
    )
    if metrics["lowest"] == metrics["highest"]:
        return F.lit(global_ctr)
    regression = LogisticRegression(
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        family="binomial",
    )
    model = regression.fit(training.withColumn("features", array_to_vector("signals")))
    terms = [
        float(weight) * F.col("signals")[i]
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_clicks(
    clicks: DataFrame,
    inviews: DataFrame,
    metadata: DataFrame,
    cutoff_ms: int,
    training_days: int = 7,
) -> DataFrame:
    """Predict ``click_probability`` for each news example first shown at or after ``cutoff_ms``.

    Training uses only events before the cutoff: all of them for the CTRs, and the examples of the
    last ``training_days`` for the regression. ``clicked`` is the observed outcome.
    """
    examples, metrics = materialize_with_metrics(
        _build_examples(clicks, inviews, metadata, cutoff_ms),
        "examples",
        shown=F.count_if(_shown_before(cutoff_ms)),
        clicked=F.count_if(_clicked_before(cutoff_ms)),
    )
    global_ctr = (metrics["clicked"] + 1) / (metrics["shown"] + 2)
    training_start_ms = days_before(cutoff_ms, training_days)
    featurized = _add_features(examples, training_start_ms, cutoff_ms, global_ctr)
    training = featurized.filter(_shown_before(cutoff_ms)).select(
        "signals", _clicked_before(cutoff_ms).cast("double").alias("label")
    )
    return featurized.filter(~_shown_before(cutoff_ms)).select(
        "device_id",
        "newsid",
        F.isnotnull("clicked_at").alias("clicked"),
        _fit_click_probability(training, global_ctr).alias("click_probability"),
    )
