"""Tests for profile scores and watch-time weights, using examples that can be checked by hand."""

import json
import math
from dataclasses import replace

import pytest

from feedlens.functions.times import DAY_MS
from feedlens.operators import watch_time
from feedlens.plans.definitions import build_sql
from feedlens.plans.inputs import AS_OF_MS
from feedlens.sources.tables import SCHEMAS
from tests.odd_rows import make_event, make_metadata_row
from tests.support import (
    QUERIES,
    make_df,
    collect_rows,
    write_data_dir,
)

ENTRY_SCHEMA = "device_id string, entry_key string, entry_value double"


def make_click_log_df(spark, *events):
    rows = [
        make_event(device, newsid, int(age_days * DAY_MS))
        for device, newsid, age_days in events
    ]
    return make_df(spark, rows, SCHEMAS["click_log"])


@pytest.fixture
def example(spark):
    clicks = make_click_log_df(
        spark,
        *[("u1", "n1", 0.5), ("u1", "n2", 1.5), ("u1", "n1", 9.5)],
        *[("u2", "n1", 2.5), ("u3", "n3", 0.5)],
    )
    inviews = make_click_log_df(
        spark,
        *[("u1", "n1", 0.5), ("u1", "n2", 1.5), ("u1", "n3", 1.5)],
        *[("u2", "n1", 2.5), ("u2", "n2", 2.5), ("u3", "n4", 0.5)],
    )
    tags_by_article = {"n1": ["A"], "n2": ["A", "B"], "n3": ["B"], "n4": ["C"]}
    metadata_rows = [
        make_metadata_row(newsid, tag=tags) for newsid, tags in tags_by_article.items()
    ]
    return clicks, inviews, make_df(spark, metadata_rows, SCHEMAS["content_meta"])


def test_far_future_timestamp_does_not_corrupt_other_device_scores(spark, tmp_path):
    clicks = [
        make_event("ordinary", "n1", 1),
        make_event("ahead", "n1", "2147483647000"),
    ]
    data_dir = write_data_dir(
        tmp_path, click_log=clicks, content_meta=[make_metadata_row("n1", tag=[*"abc"])]
    )
    scores = QUERIES["cs_scores"](spark, data_dir).filter(
        "device_id = 'ordinary' and feature = 'a'"
    )
    assert scores.first().cs == pytest.approx(0.184476, abs=1e-6)


def make_watch_events_df(spark, *events):
    rows = [
        (feed, "d", newsid, kind, visit_token, 1000 * ts_seconds)
        for ts_seconds, visit_token, feed, kind, newsid in events
    ]
    base_schema = (
        "feed string, device_id string, newsid string, kind string, visit_token string"
    )
    return make_df(spark, rows, f"{base_schema}, ts bigint")


def test_watch_time_ends_at_next_event_in_any_feed(spark, at_both_sizes):
    events = make_watch_events_df(
        spark,
        (0, "morning", "video", "click", "left for the news"),
        (0, "morning", "video", "inview", "shown at the same time"),
        (2, "morning", "news", "inview", "article"),
        (9, "morning", "video", "click", "watched for two hours"),
        (7209, "morning", "video", "click", "last of its visit"),
        (50_000, "evening", "video", "click", "last, but soon left"),
        (50_004, None, "video", "click", "very last"),
    )
    assert dict(
        collect_rows(
            watch_time.infer_click_watch_time(events).select("newsid", "watch_ms")
        )
    ) == {
        "left for the news": 2000,
        "watched for two hours": 7_200_000,
        "last of its visit": 30_000,
        "last, but soon left": 4000,
        "very last": 30_000,
    }


def test_watch_time_weight_is_monotonic_and_prefers_player_reports(spark):
    start_seconds = {"600 s": 0, "601 s": 600, "looped": 1201, "unreported": 1202}
    events = make_watch_events_df(
        spark,
        *[
            (start_seconds[newsid], "v", "video", "click", newsid)
            for newsid in start_seconds
        ],
    )
    plays = [("looped", 5000), ("looped", 10**7), ("unreported", -1)]
    player_reports = make_df(
        spark, [("d", *play, 99_000) for play in plays], SCHEMAS["play_log"]
    )
    weights = watch_time.compute_watch_time_pair_weights(
        events, "video", DAY_MS, player_reports
    )
    expected_seconds = {"600 s": 600, "601 s": 601, "looped": 99, "unreported": 30}
    assert dict(
        collect_rows(weights.select("newsid", "click_weight"))
    ) == pytest.approx(
        {
            newsid: 0.99 * math.log(1 + watch_seconds, 31)
            for newsid, watch_seconds in expected_seconds.items()
        }
    )
