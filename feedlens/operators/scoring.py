"""Affinity scores that measure a device's interest in a feature relative to other devices.

Within a feed and feature type, every score is computed from six time-decayed sums:

=====  =========================  ==========================================================
``c``  ``click_weight``           the device's clicks on the feature
``e``  ``inview_weight``          the device's exposures to the feature
``t``  ``device_click_weight``    the device's clicks on all features of the type
``C``  ``feature_click_weight``   clicks on the feature across all devices
``E``  ``feature_inview_weight``  exposures to the feature across all devices
``T``  ``cohort_click_weight``    ``t`` summed over the devices that clicked the feature
=====  =========================  ==========================================================

``W(n, k)`` below is the Wilson lower bound for ``k`` successes in ``n`` trials.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.affinity import wilson_lower_bound
from feedlens.functions.evaluation import order_keys_for_sort
from feedlens.operators.content import (
    FEATURE_TYPES,
    ITEM_KEYS,
    TypesByFeed,
    pack_features,
    unpack_features,
    with_type_names,
)
from feedlens.operators.lookups import Lookup
from feedlens.operators.skew import HotKeys, salted_join, estimate_task_count
from feedlens.workspace import materialize, materialize_with_metrics, run_concurrently

FEATURE_KEYS = ["feed", "feature_type", "feature"]
DEVICE_FEATURE_KEYS = ["feed", "feature_type", "device_id", "feature"]
# During aggregation, the feed and feature type are encoded as a single number, type_no.
_ENCODED_FEATURE_KEYS = ["feature", "type_no"]
_DEVICE_TYPE_KEYS = ["device_id", "type_no"]
_WEIGHT_COLUMNS = ["click_weight", "inview_weight"]

# Pseudo-counts added to each device's clicks in the smoothed scores.
SHARE_PSEUDO_CLICKS = 3
CLICK_THROUGH_PSEUDO_CLICKS = 0.1


def is_clicked() -> Column:
    """Return whether a row of weights or aggregates includes a click."""
    return F.col("click_weight").isNotNull()


def is_exposed() -> Column:
    """Return whether a row of weights or aggregates includes an exposure."""
    return F.col("inview_weight").isNotNull()


def click_share() -> Column:
    """``cs = W(t, c) / W(T, C)``: the feature's share of device clicks relative to its cohort."""
    device_share = wilson_lower_bound(
        F.col("device_click_weight"), F.col("click_weight")
    )
    return F.try_divide(device_share, F.col("cohort_share_bound"))


def click_through() -> Column:
    """``ck = W(e, c) / W(E, C)``: the device's CTR on the feature relative to its global CTR."""
    device_rate = wilson_lower_bound(F.col("inview_weight"), F.col("click_weight"))
    return F.try_divide(device_rate, F.col("click_rate_bound"))


def smooth_click_share() -> Column:
    """``((c + 3) / (t + 3 T / C)) / (C / T)``: click share smoothed toward the cohort's share."""
    cohort_share = F.try_divide(
        F.col("feature_click_weight"), F.col("cohort_click_weight")
    )
    clicks = F.col("click_weight") + SHARE_PSEUDO_CLICKS
    expected_clicks = F.col("device_click_weight") * cohort_share + SHARE_PSEUDO_CLICKS
    return clicks / expected_clicks


def _clicks_or_zero() -> Column:
    return F.coalesce("click_weight", F.lit(0.0))


def _normalize_by_global_click_rate(device_rate: Column) -> Column:
    """Divide by the global click rate bound for exposed pairs, using 0 if that is undefined."""
    ratio = F.try_divide(device_rate, F.col("click_rate_bound"))
    return F.when(is_exposed(), F.coalesce(ratio, F.lit(0.0)))


def smooth_click_through() -> Column:
    """``((c + 0.1) / e) / W(E, C)``, which also scores features with exposures but no clicks."""
    clicks = _clicks_or_zero() + CLICK_THROUGH_PSEUDO_CLICKS
    return _normalize_by_global_click_rate(F.try_divide(clicks, F.col("inview_weight")))


def prior_click_through() -> Column:
    """``W(e, c + p) / W(E, C)``, where ``p`` is the feature's ``prior``; 0 if it has no prior."""
    clicks = _clicks_or_zero() + F.col("prior")
    return _normalize_by_global_click_rate(
        wilson_lower_bound(F.col("inview_weight"), clicks)
    )


def entry_key(metric: Column) -> Column:
    """Build the score key used in profiles and daily statistics: ``<type>_<feature>_<metric>``."""
    return F.concat_ws("_", "feature_type", "feature", metric)


def unpivot_scores(sums: DataFrame, *extra_columns: str, **scores: Column) -> DataFrame:
    """Unpivot non-null scores to a row per device, feature and metric, with ``extra_columns``."""
    return (
        sums.withColumns(scores)
        .unpivot(
            [*DEVICE_FEATURE_KEYS, *extra_columns], list(scores), "metric", "score"
        )
        .filter(F.isnotnull("score"))
    )


def daily_priors(statistics: DataFrame, pday: str) -> DataFrame:
    """Return the maximum finite average per ``target_key`` on ``pday`` as its ``prior``."""
    is_finite = F.abs("avg_value") < float("inf")
    return (
        statistics.filter((F.col("pday") == pday) & is_finite)
        .groupBy("target_key")
        .agg(F.max("avg_value").alias("prior"))
    )


def _totals_per_type() -> dict[str, Column]:
    return {
        "device_click_weight": F.sum("click_weight"),
        "device_features": F.count("*"),
    }


class InterestAggregates:
    """Time-decayed sums for all feature types, computed from pair weights and item metadata.

    The constructor reads the logs and parses the metadata once each, and materializes both.
    """

    def __init__(
        self,
        pairs: DataFrame,
        metadata: DataFrame,
        types_by_feed: TypesByFeed = FEATURE_TYPES,
    ):
        spark = pairs.sparkSession
        feed_pairs = pairs.filter(F.col("feed").isin(*types_by_feed))
        count_exprs = {"pairs": F.count("*"), "exposed": F.count("inview_weight")}
        (self.pairs, counts), self._bundles = run_concurrently(
            spark,
            lambda: materialize_with_metrics(feed_pairs, "pairs", **count_exprs),
            lambda: Lookup(
                pack_features(metadata, types_by_feed), ITEM_KEYS, "bundles"
            ),
        )
        self._types_by_feed = types_by_feed
        self._tasks = estimate_task_count(spark, counts["pairs"])
        self._has_exposures = counts["exposed"] > 0

    def per_device(self) -> DataFrame:
        """Return ``c``, ``e`` and ``t`` for each device and feature with a click or an exposure."""
        sums = self._device_sums(self.pairs, clicked_only=False)
        return self._named(sums).drop("device_features")

    def per_feature(self) -> DataFrame:
        """Return ``C``, ``E``, ``T``, ``clickers`` and both bounds per feature with an event."""
        click_sums = self._device_sums(
            self.pairs.filter(is_clicked()), clicked_only=False
        )
        return self._named(self._feature_sums(click_sums))

    def clicked(self) -> DataFrame:
        """Return all sums needed for scoring, for each device and feature with a click."""
        return self._all_sums(clicked_only=True)

    def clicked_or_exposed(self, priors: DataFrame | None = None) -> DataFrame:
        """Like :meth:`clicked`, plus exposure-only features and optional :func:`daily_priors`."""
        return self._all_sums(clicked_only=False, priors=priors)

    def in_items(self, candidates: DataFrame) -> DataFrame:
        """Return all sums for each candidate item feature that the device clicked or was shown.

        ``candidates`` must have ``feed``, ``device_id`` and ``newsid`` and should be materialized.
        Its other columns are preserved. The result has one row per feature occurrence. Sums of
        unclicked features that match no candidate are dropped in the task that computes them.
        """
        candidate_columns = candidates.drop("feed", "device_id").columns
        items = candidates.select(
            "device_id", *ITEM_KEYS, F.struct(*candidate_columns).alias("candidate")
        )
        devices = self.pairs.select("device_id").union(items.select("device_id"))
        if hot_devices := HotKeys(devices, ["device_id"]):
            (pairs, hot_pairs), (items, hot_items) = map(
                hot_devices.separate, (self.pairs, items)
            )
            hot_sums = self._hot_asked_sums(hot_pairs, hot_items)
            sums = self._ordinary_asked_sums(pairs, items).unionByName(hot_sums)
        else:
            sums = self._ordinary_asked_sums(self.pairs, items)
        sums = materialize(sums, "asked-sums")
        is_candidate = F.isnotnull("candidate")
        feature_sums = self._feature_sums(sums.filter(~is_candidate))
        feature_lookup = Lookup(feature_sums, _ENCODED_FEATURE_KEYS, "feature-sums")
        decoded = self._named(
            feature_lookup.join_mostly_in_place(
                sums.filter(is_candidate), ["device_id"]
            )
        )
        return decoded.withColumns(
            {name: F.col("candidate")[name] for name in candidate_columns}
        ).drop("candidate")

    def _named(self, sums: DataFrame) -> DataFrame:
        return with_type_names(sums, self._types_by_feed)

    def _all_sums(
        self, clicked_only: bool, priors: DataFrame | None = None
    ) -> DataFrame:
        device_sums = materialize(
            self._device_sums(self.pairs, clicked_only), "device-sums"
        )
        feature_sums = self._feature_sums(device_sums)
        if priors is not None:
            feature_sums = self._with_priors(feature_sums, priors)
        feature_lookup = Lookup(feature_sums, _ENCODED_FEATURE_KEYS, "feature-sums")
        return self._named(
            feature_lookup.join_mostly_in_place(device_sums, spread_by=["device_id"])
        )

    def _with_priors(self, feature_sums: DataFrame, priors: DataFrame) -> DataFrame:
        decoded = self._named(feature_sums.withColumn("sums", F.struct("*")))
        keyed = decoded.select("sums.*", entry_key(F.lit("ck")).alias("target_key"))
        return keyed.join(priors, "target_key", "left").drop("target_key")

    def _device_sums(self, pairs: DataFrame, clicked_only: bool) -> DataFrame:
        """Compute ``c``, ``e``, ``t`` and ``device_features``, the device's row count per type."""
        hot_devices = HotKeys(pairs, ["device_id"])
        if not hot_devices:
            return self._ordinary_device_sums(pairs, clicked_only)
        non_hot_pairs, hot_pairs = hot_devices.separate(pairs)
        hot_sums = self._hot_device_sums(hot_pairs, clicked_only)
        return self._ordinary_device_sums(non_hot_pairs, clicked_only).unionByName(
            hot_sums
        )

    def _sum_per_feature(
        self, enriched_pairs: DataFrame, clicked_only: bool
    ) -> DataFrame:
        weight_exprs = [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]
        features = unpack_features(enriched_pairs, self._types_by_feed)
        sums = features.groupBy(*_DEVICE_TYPE_KEYS, "feature").agg(*weight_exprs)
        return sums.filter(is_clicked()) if clicked_only else sums

    def _ordinary_device_sums(self, pairs: DataFrame, clicked_only: bool) -> DataFrame:
        """Partition by device before aggregating, to avoid shuffling the exploded feature rows."""
        enriched = self._bundles.join_partitioned(pairs, self._tasks, by=["device_id"])
        if clicked_only and self._has_exposures:
            # Devices without clicks produce no output, so skip unpacking their exposures.
            has_clicks = F.bool_or(is_clicked()).over(Window.partitionBy("device_id"))
            enriched = enriched.withColumn("ever_clicks", has_clicks).filter(
                "ever_clicks"
            )
        type_window = Window.partitionBy(*_DEVICE_TYPE_KEYS)
        total_exprs = {
            name: expr.over(type_window) for name, expr in _totals_per_type().items()
        }
        return self._sum_per_feature(enriched, clicked_only).withColumns(total_exprs)

    def _hot_device_sums(self, pairs: DataFrame, clicked_only: bool) -> DataFrame:
        """Aggregate hot devices by feature to distribute the load, then join their totals back."""
        enriched = self._bundles.join(pairs, spread_by=["device_id"])
        sums = materialize(
            self._sum_per_feature(enriched, clicked_only), "hot-device-sums"
        )
        total_exprs = [expr.alias(name) for name, expr in _totals_per_type().items()]
        type_totals = sums.groupBy(*_DEVICE_TYPE_KEYS).agg(*total_exprs)
        return Lookup(type_totals, _DEVICE_TYPE_KEYS, "hot-device-totals").join(
            sums, spread_by=["feature"]
        )

    def _ordinary_asked_sums(
        self, pairs: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Compute ``c``, ``e`` and ``t`` for clicked features and candidate features with events.

        Candidates and pairs are co-partitioned by device, so a local sort matches them to the sums.
        """
        enriched_pairs, enriched_candidates = (
            self._bundles.join_partitioned(df, self._tasks, by=["device_id"]).drop(
                *ITEM_KEYS
            )
            for df in (pairs, candidates)
        )
        feature_window = Window.partitionBy(*_DEVICE_TYPE_KEYS, "feature")
        weight_exprs = {
            name: F.max(name).over(feature_window) for name in _WEIGHT_COLUMNS
        }
        is_candidate = F.isnotnull("candidate")
        clicks = F.sum(F.when(~is_candidate, F.col("click_weight")))
        return (
            self._sum_per_feature(enriched_pairs, clicked_only=False)
            .unionByName(
                unpack_features(enriched_candidates, self._types_by_feed),
                allowMissingColumns=True,
            )
            .withColumns(weight_exprs)
            .filter(is_clicked() | (is_candidate & is_exposed()))
            .withColumn(
                "device_click_weight",
                clicks.over(Window.partitionBy(*_DEVICE_TYPE_KEYS)),
            )
        )

    def _hot_asked_sums(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Like :meth:`_ordinary_asked_sums`, for devices with too many rows for one task."""
        sums = self._hot_device_sums(pairs, clicked_only=False).drop("device_features")
        enriched = self._bundles.join(candidates, spread_by=["device_id"])
        features = unpack_features(enriched, self._types_by_feed)
        join_keys = [*_DEVICE_TYPE_KEYS, "feature"]
        candidate_sums = salted_join(
            features, sums, order_keys_for_sort(join_keys), spread_by=["newsid"]
        ).drop(*ITEM_KEYS)
        return candidate_sums.unionByName(
            sums.filter(is_clicked()), allowMissingColumns=True
        )

    def _item_exposures(self) -> DataFrame:
        """Pre-aggregate exposures per item before joining features, to compute ``E`` cheaply."""
        item_sums = (
            self.pairs.filter(is_exposed())
            .groupBy(*ITEM_KEYS)
            .agg(F.sum("inview_weight").alias("inview_weight"))
        )
        enriched = item_sums.join(
            self._bundles.rows.hint("merge"), order_keys_for_sort(ITEM_KEYS)
        )
        return unpack_features(enriched, self._types_by_feed)

    def _feature_sums(self, device_sums: DataFrame) -> DataFrame:
        partial_sums = device_sums.filter(is_clicked()).withColumn(
            "inview_weight", F.lit(None)
        )
        if self._has_exposures:
            partial_sums = partial_sums.unionByName(
                self._item_exposures(), allowMissingColumns=True
            )

        def click_lower_bound(trials_column: str) -> Column:
            return wilson_lower_bound(
                F.col(trials_column), F.col("feature_click_weight")
            )

        return (
            partial_sums.groupBy(*_ENCODED_FEATURE_KEYS)
            .agg(
                F.sum("click_weight").alias("feature_click_weight"),
                F.sum("inview_weight").alias("feature_inview_weight"),
                F.count("click_weight").alias("clickers"),
                F.sum("device_click_weight").alias("cohort_click_weight"),
            )
            .withColumn("cohort_share_bound", click_lower_bound("cohort_click_weight"))
            .withColumn("click_rate_bound", click_lower_bound("feature_inview_weight"))
        )


def click_share_scores(
    pairs: DataFrame, metadata: DataFrame, types_by_feed: TypesByFeed = FEATURE_TYPES
) -> DataFrame:
    """Compute :func:`click_share` as ``cs`` for every device and feature with a click."""
    sums = InterestAggregates(pairs, metadata, types_by_feed).clicked()
    return sums.select(*DEVICE_FEATURE_KEYS, click_share().alias("cs"))
