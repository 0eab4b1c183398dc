"""Tests that approximate queries stay within their stated error bounds."""

import math
import random
from collections import defaultdict

from feedlens.plans.definitions import build_sql
from feedlens.sources.tables import SCHEMAS
from feedlens.streaming.sinks import Destination
from tests.odd_rows import AS_OF
from tests.support import (
    QUERIES,
    append_table_file,
    make_arrow_table,
    get_reference_rows,
    collect_rows,
    run_sql,
    write_data_dir,
)


def test_daily_visitors_are_within_five_percent(spark, any_data_dir):
    estimated = collect_rows(QUERIES["approx_daily_uv"](spark, any_data_dir))
    exact = get_reference_rows(any_data_dir, "access_daily_traffic")
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, estimate), (_, _, visitor_count, _) in zip(estimated, exact):
        assert abs(estimate - visitor_count) <= max(0.05 * visitor_count, 2)


def test_feature_reach_is_within_five_percent(spark, any_data_dir):
    estimated = collect_rows(QUERIES["approx_feature_reach"](spark, any_data_dir))
    reach_sql = f"""
        SELECT feed, feature_type, feature, count(*) FROM ({build_sql("device_feature_totals")})
        WHERE inview_weight IS NOT NULL GROUP BY ALL
    """
    exact = collect_rows(run_sql(any_data_dir, reach_sql))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, device_count) in zip(estimated, exact):
        assert estimate >= 1
        assert abs(estimate - device_count) <= max(0.05 * device_count, 1)


def test_score_quantiles_are_within_rank_error_bound(spark, any_data_dir):
    scores = defaultdict(list)
    for metric in ("cs", "ck"):
        for feed, feature_type, _, _, score in get_reference_rows(
            any_data_dir, f"{metric}_scores"
        ):
            scores[feed, feature_type, metric].append(score)
    estimated = collect_rows(QUERIES["approx_score_quantiles"](spark, any_data_dir))
    expected_keys = [
        (*group, percentile)
        for group in sorted(scores)
        for percentile in (10, 50, 90, 99)
    ]
    assert [row[:4] for row in estimated] == expected_keys
    for *group, percentile, count, estimate in estimated:
        sorted_scores = sorted(scores[tuple(group)])
        min_rank = max(math.floor((percentile / 100 - 0.002) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.002) * count) + 1, count)
        assert count == len(sorted_scores)
        assert (
            sorted_scores[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_scores[max_rank - 1] + 1e-9
        )


def assert_frequent_words_within_bounds(result, data_dir):
    exact = dict(get_reference_rows(data_dir, "stream_running_word_count"))
    total = sum(exact.values())
    estimated = collect_rows(result)
    assert {row[0] for row in estimated} >= {
        word for word in exact if exact[word] >= 0.002 * total
    }
    for word, estimate, total_words in estimated:
        assert total_words == total
        assert exact[word] >= 0.001 * total
        assert abs(estimate - exact[word]) <= 0.001 * total


def test_frequent_words_are_within_error_bounds(spark, any_data_dir):
    result = QUERIES["approx_frequent_words"](spark, any_data_dir)
    assert_frequent_words_within_bounds(result, any_data_dir)


def test_frequent_words_resume_from_checkpoint_with_bounded_state(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    destination = Destination(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    for batch in range(3):
        words = [f"rare-{batch}-{n}" for n in range(60_000)]
        words += [
            f"common-{count}" for count in range(30, 200, 10) for _ in range(count)
        ]
        random.Random(batch).shuffle(words)
        lines = [("socket", AS_OF, " ".join(words[n::100]), None) for n in range(100)]
        append_table_file(
            data_dir, "text_stream", make_arrow_table(lines, SCHEMAS["text_stream"])
        )
        result = QUERIES["approx_frequent_words"](spark, data_dir, destination)
        assert_frequent_words_within_bounds(result, data_dir)
    state_sizes = [
        file.stat().st_size for file in (tmp_path / "checkpoint").rglob("[0-9]*.delta")
    ]
    assert 0 < max(state_sizes) < 200_000
