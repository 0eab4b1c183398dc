"""Tests that check queries on small synthetic inputs against hand-computed results, not SQL."""

from datetime import datetime

import pytest

from feedlens.functions.times import DAY_MS
from feedlens.plans.inputs import AS_OF_MS
from tests.odd_rows import (
    make_ip_range_line,
    make_event,
    make_metadata_row,
    make_access_log_line,
)
from tests.support import QUERIES, make_line_rows, collect_rows, write_data_dir

# Wilson lower bounds for (trials, successes).
WILSON_LOWER_BOUNDS = {
    (1, 1): 0.2065493,
    (2, 1): 0.0945312,
    (2, 2): 0.3423802,
    (3, 2): 0.2076596,
}
ARTICLES = [
    make_metadata_row(newsid, publisher=None, category=[name])
    for newsid, name in ("ax", "by", "cx")
]
# Every event has weight 1. Category x has C = 2, E = 2 and T = 3; y has C = 1, E = 1 and T = 2.
TWO_READER_TABLES = {
    "content_meta": ARTICLES,
    "click_log": [
        make_event(f"d{n}", newsid, 0, ip=f"0.0.0.{n}")
        for n, newsid in ("1a", "1b", "2a")
    ],
    "inview_log": [make_event(f"d{n}", newsid, 0) for n, newsid in ("1a", "2a", "2b")],
    "feature_prior": [
        ("category_x_ck", 0.5, "20190131"),
        ("category_y_ck", 0.25, "20190201"),
    ],
    "ip_ranges": [
        (1, make_ip_range_line(1, 1, "North")),
        (2, make_ip_range_line(2, 2, "South")),
    ],
}
BOX_RECORDS = [
    "com.early,{1=null}",
    "clienttype=A&macline=m&data=com.replaced,{1=null}",
    "clienttype=A&macline=m&data=com.app,{1=20190201100000,2=20190201100130,3=}",
    "debugInfo is left out",
    "com.app,{1=20190201110000,2=20190201110010,3=}",
    "com.short",
]
BOX_LOG = make_line_rows(["2019-02-01 ".join(BOX_RECORDS)])


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables; floats compare to six digits."""

    def run_query(name, *args, **tables):
        rows = collect_rows(
            QUERIES[name](spark, write_data_dir(tmp_path, **tables), *args)
        )
        return [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


def test_smoothed_click_shares(result):
    assert [row[2:] for row in result("cs_smooth_scores", **TWO_READER_TABLES)] == [
        ("d1", "x", 12 / 13),
        ("d1", "y", 1),
        ("d2", "x", 12 / 11),
    ]


def test_feature_totals(result):
    assert [row[2:] for row in result("feature_totals", **TWO_READER_TABLES)] == [
        ("x", 2, 2, 2, 3, WILSON_LOWER_BOUNDS[2, 2]),
        ("y", 1, 1, 1, 2, WILSON_LOWER_BOUNDS[1, 1]),
    ]


@pytest.mark.parametrize(
    ("days_later", "expected"),
    [(0, [(0.5, 1), (0.5, 1), (None, 0)]), (1, [(None, 0), (None, 0), (0.25, 1)])],
)
def test_scores_use_priors_from_day_before_run_date(result, days_later, expected):
    scores = result(
        "ck_prior_scores", AS_OF_MS + days_later * DAY_MS, **TWO_READER_TABLES
    )
    assert [row[1:3] for row in scores] == [("d1", "x"), ("d2", "x"), ("d2", "y")]
    assert [row[3:] for row in scores] == expected


def test_recommends_only_unseen_articles(result):
    assert result("profile_recommendations", **TWO_READER_TABLES) == [
        ("d1", 1, "c", WILSON_LOWER_BOUNDS[2, 1] / WILSON_LOWER_BOUNDS[3, 2]),
        ("d2", 1, "c", WILSON_LOWER_BOUNDS[1, 1] / WILSON_LOWER_BOUNDS[3, 2]),
    ]


def test_regional_lifts(result):
    assert result("region_category_interest", **TWO_READER_TABLES) == [
        ("North", "x", 1, 0.5, 0.75),
        ("North", "y", 1, 0.5, 1.5),
        ("South", "x", 1, 1, 1.5),
    ]


def make_week_old_event(device_id, newsid):
    return make_event(device_id, newsid, 7 * DAY_MS, pday="20190124")


def test_top_category_tie_is_broken_alphabetically(result):
    clicks = [make_week_old_event("d", "b"), make_event("d", "a", 0)]
    changes = result("profile_changes", content_meta=ARTICLES, click_log=clicks)
    assert changes == [("d", "y", 1, "x", 1, "changed")]


def test_backtest_auc_gives_ties_half_credit(result):
    # One of the two positive (clicked) examples has a score; the negative example has none.
    clicks = [
        make_week_old_event("d", "a"),
        make_event("d", "c", 0),
        make_event("stranger", "a", 0),
    ]
    tables = {"click_log": clicks, "inview_log": [*clicks, make_event("d", "b", 0)]}
    rows = result("profile_score_backtest", content_meta=ARTICLES, **tables)
    assert len(rows) == 24
    for feature_type, _, *metrics in rows:
        assert metrics == (
            [3, 2, 1, 0.75] if feature_type == "category" else [3, 2, 0, 0.5]
        )


def test_log_rows_are_classified_by_first_matching_quality_rule(result):
    clicks = [
        ("", "?", "x"),
        ("d", "?", "x"),
        ("d", "?", 0),
        ("d", "b", 0),
        *[("d", "a", 0)] * 2,
    ]
    tables = {
        "click_log": [make_event(*click) for click in clicks],
        "inview_log": [make_event("d", "a", 0)],
    }
    assert result("log_quality_report", content_meta=ARTICLES, **tables) == [
        ("click", "news", "20190130", 6, 1, 1, 1, 1, 2),
        ("inview", "news", "20190130", 1, 0, 0, 0, 0, 1),
    ]


def make_visit_event(device_id, token, seconds_ago, page):
    return make_event(
        device_id,
        "a",
        1000 * seconds_ago,
        visit_token=token,
        page_no=str(page),
        pos="1",
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "position_click_rates",
            [(1, 1, 2, 1, WILSON_LOWER_BOUNDS[2, 1]), (2, 1, 2, 0, 0)],
        ),
        ("visit_depth", [(1, 1, 0, 0), (2, 2, 1, 15)]),
        ("device_retention", [("2019-01-30", 0, 2, 1), ("2019-01-30", 1, 1, 0.5)]),
    ],
)
def test_engagement(result, name, expected):
    today = [
        make_visit_event("d1", "v", 40, 1),
        make_visit_event("d1", "v", 40, 1),
        make_visit_event("d1", "v", 10, 2),
    ]
    yesterday = [
        make_visit_event("d1", "u", 90_000, 1),
        make_visit_event("d2", "u", 90_000, 2),
    ]
    rows = result(
        name,
        inview_log=today + yesterday,
        click_log=[make_visit_event("d1", "v", 30, 1)],
    )
    assert [row[1:] for row in rows] == expected


def test_resent_upload_replaces_previous_upload(result):
    assert result("box_details", box_log=BOX_LOG) == [
        (
            1,
            "clienttype=A&macline=m&",
            1,
            "com.app,{1=20190201100000,2=20190201100130,3=}",
        ),
        (
            1,
            "clienttype=A&macline=m&",
            2,
            "com.app,{1=20190201110000,2=20190201110010,3=}",
        ),
    ]


def test_app_usage(result):
    assert result("box_app_usage", box_log=BOX_LOG) == [("com.app", "A", 2, 1, 100, 90)]


def test_box_record_counts_by_type(result):
    counts = {
        record_type: count
        for _, record_type, count in result("box_record_kinds", box_log=BOX_LOG)
    }
    assert counts == {"header": 2, "detail": 2, "diagnostic": 1, "fragment": 1}


def test_event_value_total_ignores_null_and_nan(result):
    events = list(enumerate([1.5, -4.0, None, float("nan")]))
    assert result("event_value_total", events=events) == [(2, -2.5)]


def test_session_ends_when_inactivity_gap_is_exceeded(result):
    times = ["23:00:00", "22:30:00", "23:30:01", "23:00:00"]
    lines = [
        make_access_log_line(
            time=f"30/Jan/2019:{time} +0000",
            path=f"/{n}",
            referrer="-" if n == 1 else "r",
        )
        for n, time in enumerate(times)
    ]
    middle_ts, first_ts, last_ts, _ = (
        datetime.fromisoformat(f"2019-01-30 {time}") for time in times
    )
    assert result("access_sessions", access_log=make_line_rows(lines)) == [
        ("10.0.0.1", 1, first_ts, middle_ts, 3, "/1", "/3", None),
        ("10.0.0.1", 2, last_ts, last_ts, 1, "/2", "/2", "r"),
    ]
