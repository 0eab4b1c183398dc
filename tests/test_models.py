"""Tests for the ML models against brute-force results and held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions.times import DAY_MS, days_before
from feedlens.models import click_odds, co_clicks, lookalikes, segments, topics
from feedlens.plans import inputs
from feedlens.plans.definitions import build_sql
from feedlens.sources.tables import SCHEMAS
from tests.odd_rows import make_event, make_metadata_row
from tests.support import (
    QUERIES,
    assert_same_rows,
    get_reference_rows,
    make_df,
    collect_rows,
    run_sql,
)

CUTOFF_MS = days_before(inputs.AS_OF_MS, 7)


def get_news_click_weights(data_dir, feature_type):
    sql = f"""
        SELECT device_id, feature, click_weight FROM ({build_sql("device_feature_totals")})
        WHERE feed = 'news' AND feature_type = '{feature_type}' AND click_weight IS NOT NULL
    """
    return collect_rows(run_sql(data_dir, sql))


def to_weight_matrix(weights):
    """Return the sorted device IDs and the corresponding device-by-feature weight matrix."""
    device_ids, features, values = zip(*weights)
    devices, row_indices = np.unique(np.array(device_ids, object), return_inverse=True)
    _, column_indices = np.unique(np.array(features, object), return_inverse=True)
    matrix = np.zeros((len(devices), column_indices.max() + 1))
    matrix[row_indices, column_indices] = values
    return list(devices), matrix


def assert_close_to_exact_neighbours(result, weights, min_share):
    devices, vectors = to_weight_matrix(weights)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)
    neighbours_by_device = defaultdict(dict)
    for device, neighbour, similarity in collect_rows(result):
        assert neighbour not in neighbours_by_device[device]
        assert similarity >= 0.5
        assert similarity == pytest.approx(
            similarities[devices.index(device), devices.index(neighbour)]
        )
        neighbours_by_device[device][neighbour] = similarity
    assert max(map(len, neighbours_by_device.values())) <= 10
    exact_sum = np.sort(np.where(similarities >= 0.5, similarities, 0))[:, -10:].sum()
    assert (
        sum(sum(neighbours.values()) for neighbours in neighbours_by_device.values())
        >= min_share * exact_sum
    )


def test_lookalikes_approximate_exact_nearest_neighbours(spark, any_data_dir):
    result = QUERIES["similar_devices"](spark, any_data_dir)
    weights = get_news_click_weights(any_data_dir, "tag")
    assert_close_to_exact_neighbours(result, weights, min_share=0.99)


def test_lookalikes_are_found_with_small_block_size(spark, data_root):
    weights = get_news_click_weights(data_root / "sf0.1", "tag")
    weights_df = make_df(
        spark, weights, "device_id string, feature string, click_weight double"
    )
    result = lookalikes.find_lookalikes(weights_df, block_size=32)
    assert_close_to_exact_neighbours(result, weights, min_share=0.8)


def compute_segment_distances(spark, data_dir):
    """Validate the segmentation and compute each device's centroid distances.

    Return the segment IDs in use, the category mixes, and the distances to the assigned and
    nearest centroids.
    """
    result = collect_rows(QUERIES["device_segments"](spark, data_dir))
    devices, category_mixes = to_weight_matrix(
        get_news_click_weights(data_dir, "category")
    )
    category_mixes /= category_mixes.sum(axis=1, keepdims=True)
    assert [row[:2] for row in result] == [
        *zip(devices, (category_mixes > 0).sum(axis=1))
    ]
    segment_ids, assignments = np.unique(
        [row[2] for row in result], return_inverse=True
    )
    centroids = np.array(
        [category_mixes[assignments == n].mean(axis=0) for n in range(len(segment_ids))]
    )
    distances = np.linalg.norm(category_mixes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(devices)), assignments]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-7)
    return list(segment_ids), category_mixes, assigned_distances, distances.min(axis=1)


def test_segments_are_compact_and_converged(spark, sample_dir):
    segment_ids, category_mixes, assigned_distances, nearest_distances = (
        compute_segment_distances(spark, sample_dir)
    )
    assert segment_ids == list(range(8))
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (category_mixes - category_mixes.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_distinct_mixes_than_segments(
    spark, as_if_large, odd_dir
):
    segment_ids, *_ = compute_segment_distances(spark, odd_dir)
    assert set(segment_ids) <= set(range(8))


def test_each_category_gets_unique_vector_index(spark):
    id_string = F.col("id").cast("string")
    category_mixes = spark.range(3000).select(
        id_string.alias("device_id"), id_string.alias("feature")
    )
    vectors = segments.build_mix_vectors(
        category_mixes.withColumn("share", F.lit(1.0))
    ).collect()
    assert {row.features.size for row in vectors} == {3000}
    assert sorted(index for row in vectors for index in row.features.indices) == list(
        range(3000)
    )


def test_click_model_distinguishes_high_page_number_from_first_page(spark):
    def make_impression(index, days_ago):
        page = "100" if index % 2 else "1"
        return make_event(
            f"d{index}", f"n{index}", days_ago * DAY_MS, page_no=page, pos=page
        )

    inviews = [make_impression(n, 20) for n in range(40)] + [
        make_impression(100, 1),
        make_impression(101, 1),
    ]
    logs = [
        make_df(spark, rows, SCHEMAS["click_log"]) for rows in (inviews[:40:2], inviews)
    ]
    metadata = make_df(spark, [], SCHEMAS["content_meta"])
    first_page_row, high_page_row = collect_rows(
        click_odds.predict_clicks(*logs, metadata, CUTOFF_MS, training_days=14)
    )
    assert first_page_row[3] > 0.9 and high_page_row[3] < 0.1


def compute_auc(labels, scores):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def test_every_held_out_impression_gets_click_probability(spark, any_data_dir):
    first_timestamps = {"click": {}, "inview": {}}
    for kind, device, newsid, ts, feed, *_ in get_reference_rows(
        any_data_dir, "usable_events"
    ):
        if feed == "news":
            first_timestamps[kind].setdefault((device, newsid), ts)
    held_out_pairs = [
        pair for pair, ts in first_timestamps["inview"].items() if ts >= CUTOFF_MS
    ]
    result = collect_rows(QUERIES["click_prediction"](spark, any_data_dir))
    assert [row[:3] for row in result] == [
        (*pair, pair in first_timestamps["click"]) for pair in held_out_pairs
    ]
    assert all(0 <= row[3] <= 1 for row in result)


def test_click_model_predicts_held_out_week_without_label_leakage(spark, sample_dir):
    (clicks, inviews), metadata = inputs.read_logs(
        spark, sample_dir
    ), inputs.read_metadata(spark, sample_dir)
    result = collect_rows(
        click_odds.predict_clicks(clicks, inviews, metadata, CUTOFF_MS)
    )
    labels, scores = (np.array([row[n] for row in result]) for n in (2, 3))
    assert compute_auc(labels, scores) >= 0.58
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)

    pre_cutoff_clicks = clicks.filter(F.col("ts").try_cast("bigint") < CUTOFF_MS)
    leakage_free_df = click_odds.predict_clicks(
        pre_cutoff_clicks, inviews, metadata, CUTOFF_MS
    )
    assert_same_rows(
        collect_rows(leakage_free_df.drop("clicked")),
        [(*row[:2], row[3]) for row in result],
    )


def get_validated_recommendations(spark, data_dir):
    """Validate the recommendations and return the recommended and held-out articles by device."""
    histories = defaultdict(list)
    for feed, kind, device, newsid, last_ts, *_ in get_reference_rows(
        data_dir, "interaction_weights"
    ):
        if (feed, kind) == ("news", "click"):
            histories[device].append((last_ts, newsid))
    held_out = {
        device: max(clicks)[1]
        for device, clicks in histories.items()
        if len(clicks) >= 5
    }
    seen_by_device = {
        d: {newsid for _, newsid in histories[d]} - {held_out.get(d)} for d in histories
    }
    training_articles = set().union(*seen_by_device.values())
    recommendations = defaultdict(list)
    for device, *entry in collect_rows(
        QUERIES["collaborative_recommendations"](spark, data_dir)
    ):
        recommendations[device].append(entry)
    for device, seen_articles in seen_by_device.items():
        ranks, recommended_ids, scores = (
            [entry[n] for entry in recommendations[device]] for n in range(3)
        )
        assert ranks == list(
            range(1, min(10, len(training_articles - seen_articles)) + 1)
        )
        assert len(set(recommended_ids) & (training_articles - seen_articles)) == len(
            recommended_ids
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        device: {entry[1] for entry in recommendations[device]}
        for device in recommendations
    }, held_out


def test_co_clicks_recommend_held_out_articles(spark, sample_dir):
    recommendations, held_out = get_validated_recommendations(spark, sample_dir)
    assert (
        np.mean(
            [newsid in recommendations[device] for device, newsid in held_out.items()]
        )
        >= 0.2
    )
    assert len(set().union(*recommendations.values())) >= 100


def test_co_clicks_are_counted_regardless_of_time_gap(spark):
    def make_click(device, newsid, day):
        return f"d{device}", newsid, (10 * device + day) * DAY_MS

    cohort_clicks = [
        make_click(n, f"{'abcdefgh'[n % 8]}{day}", day)
        for n in range(80)
        for day in range(3)
    ]
    new_device_clicks = [
        make_click(90, "a0", 0),
        make_click(90, "a1", 5),
        make_click(91, "b0", 0),
        make_click(91, "b2", 5),
    ]
    clicks = make_df(
        spark,
        cohort_clicks + new_device_clicks,
        "device_id string, newsid string, last_ts bigint",
    )
    top_by_device = dict(
        collect_rows(
            co_clicks.recommend_by_co_clicks(clicks, 1).select("device_id", "newsid")
        )
    )
    assert (top_by_device["d90"], top_by_device["d91"]) == ("a2", "b1")


def test_all_unread_articles_are_recommended_when_below_limit(
    spark, as_if_large, odd_dir
):
    recommendations, held_out = get_validated_recommendations(spark, odd_dir)
    assert held_out["busy"] in recommendations["busy"]


def test_missing_topics_are_inferred_from_labelled_article_terms(spark, at_both_sizes):
    metadata_rows = [
        *[
            make_metadata_row(
                f"sport-{n}", title=f"Goal number {n}", tag=["football"], t64=["1"]
            )
            for n in range(9)
        ],
        *[
            make_metadata_row(
                f"money-{n}", title="Rates rise", tag=["banks"], t64=["2"]
            )
            for n in range(5)
        ],
        make_metadata_row("by-title", title="RATES, rise again"),
        make_metadata_row("by-tag", title=None, tag=[None, "football"], t64=[]),
        make_metadata_row("unheard-of", title="zzz", t64=[None]),
    ]
    predictions = topics.fill_missing_topics(
        make_df(spark, metadata_rows, SCHEMAS["content_meta"])
    )
    assert collect_rows(
        predictions.filter("topic_rank = 1").select("newsid", "topic_type", "topic_id")
    ) == [
        ("by-tag", "t64", "1"),
        ("by-title", "t64", "2"),
        ("unheard-of", "t64", "1"),
    ]
    totals = collect_rows(predictions.groupBy("newsid").sum("probability"))
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_topic_model_beats_majority_class_baseline_on_held_out_articles(
    spark, data_root
):
    metadata = inputs.read_metadata(spark, str(data_root / "sf0.1"))
    labelled_df = topics.extract_article_terms(metadata, ["t64"]).filter(
        F.size("topic_ids") > 0
    )
    is_held_out = F.crc32("newsid") % 5 == 0
    true_topics = dict(
        collect_rows(labelled_df.filter(is_held_out).select("newsid", "topic_ids"))
    )
    topic_model = topics.learn_topics(labelled_df.filter(~is_held_out))
    predictions = collect_rows(
        topics.assign_topics(
            labelled_df.filter(is_held_out), topic_model, topics_per_type=1
        )
    )
    correct_count = sum(
        topic in true_topics[newsid] for newsid, _, _, topic, _ in predictions
    )
    _, topic_counts = np.unique(
        np.concatenate(list(true_topics.values())), return_counts=True
    )
    assert len(predictions) == len(true_topics)
    assert correct_count >= 2 * topic_counts.max()
