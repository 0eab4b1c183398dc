"""Tests for per-batch streaming output and exactly-once results across restarts and failures."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.functions.times import DAY_MS
from feedlens.plans.inputs import AS_OF_MS
from feedlens.sources.tables import SCHEMAS, stream_table
from feedlens.streaming import sources, words
from feedlens.streaming.sinks import Destination, UpsertTable
from tests import odd_rows
from tests.support import (
    QUERIES,
    append_table_file,
    make_arrow_table,
    make_df,
    collect_rows,
    with_settings,
    write_data_dir,
)

STREAMED_TABLES = ("text_stream", "broker_records", "access_log", "http_log")
START = datetime(2019, 2, 1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def data_dir(spark, tmp_path):
    """Create a data directory with the static edge-case tables and no streaming input yet."""
    static_tables = {
        name: rows
        for name, rows in odd_rows.TABLES.items()
        if name not in STREAMED_TABLES
    }
    return write_data_dir(tmp_path / "data", **static_tables)


@pytest.fixture
def destination(tmp_path):
    return Destination(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def append_stream_batch(data_dir, row_slice):
    for name in STREAMED_TABLES:
        append_table_file(
            data_dir,
            name,
            make_arrow_table(odd_rows.TABLES[name][row_slice], SCHEMAS[name]),
        )


def append_text_lines(data_dir, *timed_lines):
    rows = [
        ("socket", START + timedelta(seconds=offset), line, None)
        for offset, line in timed_lines
    ]
    append_table_file(
        data_dir, "text_stream", make_arrow_table(rows, SCHEMAS["text_stream"])
    )


def read_socket_lines(spark, data_dir):
    return sources.plain_lines(stream_table(spark, data_dir, "text_stream"))


def collect_with_offset_seconds(df):
    return [
        ((start - START).total_seconds(), *rest) for start, *rest in collect_rows(df)
    ]


def test_running_stream_publishes_totals_after_each_batch(spark, data_dir, tmp_path):
    interval_destination = Destination(
        str(tmp_path / "output"), str(tmp_path / "checkpoint"), "50 milliseconds"
    )
    stream = words.start_total_counts(
        read_socket_lines(spark, data_dir), interval_destination
    )
    external_reader = UpsertTable(
        spark.newSession(), f"{interval_destination.output}/result", ["word"]
    )
    try:
        for line, expected in (
            ("a b", [("a", 1), ("b", 1)]),
            ("b", [("a", 1), ("b", 2)]),
        ):
            append_text_lines(data_dir, (0, line))
            stream.query.processAllAvailable()
            assert collect_rows(stream.current()) == expected
            assert collect_rows(external_reader.read()) == expected
    finally:
        stream.query.stop()


def test_preview_prints_batch_updates(spark, data_dir, destination, capsys):
    append_text_lines(data_dir, (0, "hello hello"))
    QUERIES["stream_running_word_count"](
        spark, data_dir, replace(destination, preview_rows=10)
    )
    assert "|hello|2 " in capsys.readouterr().out


def test_sink_rejects_stream_after_checkpoint_loss(
    spark, data_dir, destination, tmp_path
):
    for _ in range(2):
        append_text_lines(data_dir, (0, "a"))
        QUERIES["stream_word_count"](spark, data_dir, destination)
    new_checkpoint_destination = Destination(
        destination.output, str(tmp_path / "new-checkpoint")
    )
    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        QUERIES["stream_word_count"](spark, data_dir, new_checkpoint_destination)


def test_watermark_bounds_state_and_preserves_results(spark, data_dir, destination):
    windows = words.EventTimeWindows(max_lateness="10 seconds")
    for batch in ([(0, "a")], [(100, "a")], [(1, "a"), (96, "a")]):
        append_text_lines(data_dir, *batch)
        stream = words.start_window_counts(
            read_socket_lines(spark, data_dir), destination, windows
        )
        result_df = stream.final()
    assert collect_with_offset_seconds(result_df) == [
        (0, "a", 1),
        (95, "a", 1),
        (100, "a", 1),
    ]
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    ("seconds", "slide"), [(5, 5), (5, 10), (3, 7), (10, 5), (7, 3)]
)
def test_window_ends_align_to_slide_interval(spark, seconds, slide):
    offsets = range(40)
    epoch_offset = int((START - datetime(1970, 1, 1)).total_seconds())
    window_ends = [end for end in range(1, 60) if (epoch_offset + end) % slide == 0]
    counts = [
        (end - seconds, "a", sum(end - seconds <= t < end for t in offsets))
        for end in window_ends
    ]
    input_rows = [(START + timedelta(seconds=t), "a") for t in offsets]
    lines_df = make_df(spark, input_rows, "sent_at timestamp, line string")
    result_df = words.count_words_per_window(
        lines_df, words.EventTimeWindows(seconds, slide)
    )
    assert collect_with_offset_seconds(result_df) == [row for row in counts if row[2]]


def test_late_data_updates_top_words_and_rankings(
    spark, data_dir, destination, tmp_path
):
    for batch in ([(0, "a a a b b c d"), (5, "untouched")], [(4, "d d d")]):
        append_text_lines(data_dir, *batch)
        top_words_df = QUERIES["stream_top_words"](spark, data_dir, destination)
    reranked_rows = [(0, 1, "d", 4), (0, 2, "a", 3), (0, 3, "b", 2)]
    assert collect_with_offset_seconds(top_words_df) == [
        *reranked_rows,
        (5, 1, "untouched", 1),
    ]
    second_batch_dir = sorted((tmp_path / "output" / "rankings").iterdir())[-1]
    ranking_df = spark.read.parquet(str(second_batch_dir)).select("word", "occurrences")
    assert collect_rows(ranking_df, ordered=True) == [
        ("d", 4),
        ("a", 3),
        ("b", 2),
        ("c", 1),
    ]


def test_invalid_messages_are_quarantined(spark, data_dir, destination):
    append_stream_batch(data_dir, slice(None))
    result_df = QUERIES["stream_latest_interactions"](spark, data_dir, destination)
    quarantined_df = spark.read.parquet(f"{destination.output}/unusable/*")
    events = [row for row in odd_rows.BROKER_RECORDS if row[0] in ("click", "inview")]
    assert sum(
        row.messages for row in result_df.collect()
    ) + quarantined_df.count() == len(events)
    assert ("inview", 0, 3, True, '{"ts":') in collect_rows(
        quarantined_df.drop("batch_id")
    )


def read_latest_batch(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.iterdir()))).drop("batch_id")


def test_late_data_rewrites_only_affected_running_totals(
    spark, data_dir, destination, tmp_path
):
    for batch in ([(0, "a b"), (5, "a b"), (10, "a b")], [(6, "a a")]):
        rows = [
            ("agent", START + timedelta(seconds=offset), None, line.encode())
            for offset, line in batch
        ]
        append_table_file(
            data_dir, "text_stream", make_arrow_table(rows, SCHEMAS["text_stream"])
        )
        QUERIES["stream_payload_running_count"](spark, data_dir, destination)
    latest_batch_df = read_latest_batch(spark, tmp_path / "output" / "result")
    assert latest_batch_df.columns == ["window_start", "word", "running_total"]
    assert collect_with_offset_seconds(latest_batch_df) == [(5, "a", 4), (10, "a", 5)]


def test_category_interest_does_not_read_previous_output(spark, destination, tmp_path):
    article = odd_rows.make_metadata_row("n", category=["c"])
    data_dir = write_data_dir(tmp_path / "data", content_meta=[article])

    def process_click(days_ago):
        payload = {
            "deviceId": "d",
            "newsid": "n",
            "ts": str(AS_OF_MS - days_ago * DAY_MS),
        }
        message = odd_rows.make_broker_record("click", 0, days_ago, 0, payload)
        append_table_file(
            data_dir,
            "broker_records",
            make_arrow_table([message], SCHEMAS["broker_records"]),
        )
        QUERIES["stream_category_interest"](spark, data_dir, destination)
        return collect_rows(read_latest_batch(spark, tmp_path / "output" / "result"))

    assert process_click(days_ago=3) == [("d", "c", 1, pytest.approx(0.99**3))]
    for file in (tmp_path / "output").rglob("part-*"):
        file.write_text("deliberately corrupted for the test")
    assert process_click(days_ago=1) == [("d", "c", 0, pytest.approx(0.99 - 0.99**3))]
    assert process_click(days_ago=2) == []
