"""Tests for files, stored tables, the catalog, databases, the broker and shared storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens import workspace
from feedlens.filesystem import Folder
from feedlens.sources import broker
from feedlens.sources.stored_tables import KeyedTable, list_superseded_parts
from tests.support import make_df, collect_rows


def counts(spark, *rows):
    return make_df(spark, rows, "key string, n bigint")


def make_running_sum_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(path), counts(spark).schema, sum_by_key, **options)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = make_running_sum_table(spark, tmp_path)
    assert collect_rows(table.read()) == []
    table.merge(counts(spark, ("a", 1), ("a", 2)))
    table.merge(counts(spark, ("a", 100)))
    (sorted(tmp_path.iterdir())[-1] / "_SUCCESS").unlink()
    assert collect_rows(table.read()) == [("a", 3)]
    make_running_sum_table(spark, tmp_path).merge(counts(spark, ("a", 1), ("b", 1)))
    assert collect_rows(table.read()) == [("a", 4), ("b", 1)]


def test_merge_writes_only_incoming_batch(spark, tmp_path):
    table = make_running_sum_table(spark, tmp_path)
    table.merge(counts(spark, *[(f"old-{n}", 1) for n in range(50)]))
    table.merge(counts(spark, ("old-0", 1), ("old-0", 1)))
    assert collect_rows(spark.read.parquet(str(max(tmp_path.iterdir())))) == [
        ("old-0", 2)
    ]
    assert collect_rows(table.read().filter("n > 1")) == [("old-0", 3)]


def test_batch_replay_is_idempotent_across_compactions(spark, tmp_path):
    previous_run_part = tmp_path / "0-0-abc"
    counts(spark, ("a", 1)).write.parquet(str(previous_run_part))
    table = make_running_sum_table(spark, tmp_path, fan_in=2)
    for batch_id in range(1, 8):
        for _attempt in range(2):
            table.apply_batch(counts(spark, ("a", 1)), batch_id)
        assert collect_rows(table.read()) == [("a", batch_id + 1)]
    stored_ranges = {
        tuple(map(int, part_dir.name.split("-")[:2])) for part_dir in tmp_path.iterdir()
    }
    active_ranges = {(0, 3), (4, 5), (6, 6), (7, 7)}
    superseded_ranges = {(4, 4), (5, 5)}
    assert previous_run_part.exists()
    assert stored_ranges == {(0, 0)} | active_ranges | superseded_ranges
    table.expire()
    assert list_superseded_parts(Folder(spark, tmp_path)) == [previous_run_part.name]


def test_expire_keeps_only_active_parts_after_separate_merges(spark, tmp_path):
    for _ in range(18):
        make_running_sum_table(spark, tmp_path).merge(counts(spark, ("a", 1)))
    make_running_sum_table(spark, tmp_path).expire()
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_rows(make_running_sum_table(spark, tmp_path).read()) == [("a", 18)]


def test_part_files_are_range_partitioned_and_sorted_by_key(
    spark, as_if_large, tmp_path
):
    keys = [f"{n * 37 % 100:02d}" for n in range(100)]
    make_running_sum_table(spark, tmp_path, sorted_by=["key"]).merge(
        counts(spark, *[(k, 1) for k in keys])
    )
    files = sorted(tmp_path.glob("*/part-*"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == sorted(keys)


def test_kafka_options_set_start_timestamp_and_handle_idle_partitions():
    assert broker.kafka_options("kafka://a:1,b:2", ["click", "news"], start_ms=5) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "click,news",
        "startingTimestamp": "5",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert (
        broker.kafka_options("kafka://a:1", ["text"])["startingOffsets"] == "earliest"
    )


def test_kafka_records_are_converted_to_archive_schema(spark, odd_dir):
    sent_at = datetime(2019, 2, 1)
    kafka_df = make_df(
        spark,
        [(None, "é".encode(), "text", 3, 42, sent_at)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    converted_df = broker.from_kafka_records(kafka_df)
    archived_df = broker.read_messages(
        spark, f"{odd_dir}/broker_records.parquet", ["text"]
    )
    assert converted_df.dtypes == archived_df.dtypes
    assert collect_rows(converted_df) == [("text", 3, 42, sent_at, None, "é")]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    def materialize_step():
        return workspace.materialize(spark.range(3), "step")

    def build_result():
        return workspace.run_concurrently(spark, materialize_step)[0]

    result_df = workspace.materialize_with_cleanup(spark, build_result, "result")
    session_dir = Path(
        workspace.scratch_path(spark, "any").removeprefix("file:")
    ).parent
    assert list(session_dir.glob("result-*")) and not list(session_dir.glob("step-*"))
    assert result_df.count() == 3


@pytest.mark.parametrize("settings", [{}, {"spark.checkpoint.dir": "hdfs:///shared"}])
def test_cluster_requires_checkpoint_dir(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf=settings, sparkContext=context)
    if settings:
        assert workspace.get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(cluster_session)
