"""End-to-end tests for the CLI commands, from raw input files to outputs and job reports."""

import json
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens import cli
from tests import odd_rows
from tests.support import assert_matches_reference_sql, get_reference_rows, collect_rows

AS_OF = "2019-02-01T00:00:00Z"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command in the test session and returns its report, or None on failure."""

    def run_command(command):
        exit_code = cli.main(shlex.split(command), spark)
        stdout = capsys.readouterr().out
        assert exit_code == (0 if stdout else 1)
        return json.loads(stdout) if stdout else None

    return run_command


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def text_file(tmp_path):
    """Provide a function that writes lines to a file in a new directory and returns the directory."""

    def write_lines(name, lines):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.txt").write_bytes(
            "".join(f"{x}\n" for x in lines).encode()
        )
        return tmp_path / name

    return write_lines


@pytest.fixture
def archive(odd_dir):
    return f"{odd_dir}/broker_records.parquet"


def make_event_lines(log_rows, feed):
    # Synthetic events, plus one record truncated in transit.
    events = [
        dict(
            deviceid="decoy",
            deviceId=row["device_id"],
            newsid=row["newsid"],
            ts=row["ts"],
        )
        for row in log_rows
        if row["feed"] == feed
    ]
    return [*map(json.dumps, events), '{"deviceId":"cut']


def get_metadata_lines(feed):
    return [line for line_feed, _, line in odd_rows.METADATA if line_feed == feed]


def make_profile_input_args(text_file, feed):
    clicks = make_event_lines(odd_rows.CLICKS, feed)
    return (
        f"--clicks {text_file('early', clicks[:2])},{text_file('late', clicks[2:])}, "
        f"--inviews {text_file('inviews', make_event_lines(odd_rows.INVIEWS, feed))} "
        f"--metadata {text_file('metadata', get_metadata_lines(feed))} --as-of {AS_OF}"
    )


def read_output_lines(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line.decode() for file in part_files for line in file.read_bytes().splitlines()
    ]


def format_profile_lines(entries):
    """Format sorted profile entries as the expected output lines, one per device."""
    pairs_by_device = {}
    for device, key, value in entries:
        decimals = 0 if key.endswith("_pv_stat") else 6
        pairs_by_device.setdefault(device, []).append(f"{key}:{value:.{decimals}f}")
    return sorted(
        f"{device}\t{','.join(pairs)}" for device, pairs in pairs_by_device.items()
    )


@pytest.mark.parametrize(("kind", "files"), [("news", 20), ("video", 10)])
def test_profiles_are_written_to_fixed_number_of_files(
    run, text_file, out, kind, files
):
    events = [
        json.dumps({"deviceId": f"d{n}", "newsid": "n1", "ts": "5"}) for n in range(200)
    ]
    log_dir = text_file("log", events)
    empty_input_dir = text_file("nothing", [])
    input_args = (
        f"--clicks {log_dir} --inviews {empty_input_dir} --metadata {empty_input_dir}"
    )
    run(f"build-profiles --kind {kind} {input_args} --output {out}")
    assert len(list(out.glob("part-*"))) == files
    assert len(read_output_lines(out)) == 200


def test_run_without_valid_events_still_emits_report(run, text_file, out):
    invalid_input_dir = text_file("junk", ["no json", "{}"])
    input_args = f"--clicks {invalid_input_dir} --inviews {invalid_input_dir} --metadata {invalid_input_dir}"
    report = run(f"build-profiles --kind news {input_args} --output {out}")
    assert report["clicks"] == {"rows": 2, "malformed": 1, "unusable": 1}
    assert report["profiled_devices"] == report["clicking_devices"] == 0


def test_job_fails_and_logs_error_when_output_dir_exists(run, text_file, caplog):
    existing_dir = text_file("taken", ["keep me"])
    input_args = make_profile_input_args(text_file, "news")
    assert (
        run(f"build-profiles --kind news {input_args} --output {existing_dir}") is None
    )
    assert "build_profiles failed" in caplog.text and "already exists" in caplog.text
    assert (existing_dir / "lines.txt").read_text() == "keep me\n"


def test_extract_topics_reports_time_range_and_start_offsets(run, archive, out):
    time_range_args = f"--days 3 --as-of {AS_OF}"
    report = run(
        f"extract-topics --source {archive} --topics click {time_range_args} --output {out}"
    )
    assert report == {
        "start": "2019-01-29T00:00:00+00:00",
        "as_of": "2019-02-01T00:00:00+00:00",
        "first_offsets": [{"topic": "click", "partition_id": 0, "first_offset": 5}],
        "messages": 5,
    }


def test_strict_decoding_fails_on_malformed_message(run, archive, tmp_path, caplog):
    command = f"decode-events --source {archive} --output {tmp_path}"
    assert run(f"{command}/a --topics click,inview") == {"messages": 14, "malformed": 4}
    assert run(f"{command}/b --topics click --strict") == {
        "messages": 7,
        "malformed": 0,
    }
    assert run(f"{command}/c --topics inview --strict") is None
    assert "malformed message in inview, partition 0, offset 0" in caplog.text


def test_load_catalogue_quarantines_rejected_lines_with_reason(
    spark, run, text_file, out
):
    metadata_dir = text_file("metadata", get_metadata_lines("news"))
    report = run(f"load-catalogue --feed news --metadata {metadata_dir} --output {out}")
    assert report == {"accepted": 9, "rejected": 12}
    reason_counts = spark.read.parquet(f"{out}/rejected").groupBy("reason").count()
    assert collect_rows(reason_counts) == [("malformed", 9), ("missing_id", 3)]


def test_run_query_output_matches_reference_sql(spark, run, out, odd_dir):
    options = f"--data-dir {odd_dir} --as-of {AS_OF} --output {out}"
    assert run(f"run-query --query active_devices {options}") is None
    report = run(f"run-query --query interaction_weights {options}")
    assert report["rows"] == len(get_reference_rows(odd_dir, "interaction_weights"))
    assert_matches_reference_sql(
        spark.read.parquet(str(out)), odd_dir, "interaction_weights"
    )


def test_run_query_accepts_only_declared_parameters(run, out, odd_dir):
    command = f"run-query --query box_app_usage --data-dir {odd_dir} --output {out} --parameters"
    assert run(f"""{command} '{{"day": "2019-02-02"}}'""") is None
    assert (
        run(f"""{command} '{{"log_date": "2019-02-02"}}'""")["log_date"] == "2019-02-02"
    )


def test_daily_run_uses_priors_from_previous_day(run, text_file, out, tmp_path):
    input_args = (
        f"{make_profile_input_args(text_file, 'news')} --statistics {tmp_path}/days"
    )
    run(f"build-profiles --kind news {input_args} --output {out}/first")
    daily_command = f"build-daily-profiles {input_args.replace(f'--as-of {AS_OF}', '')}"
    second_report = run(f"{daily_command} --pday 20190202 --output {out}/second")
    assert second_report["with_prior"] > 0
    assert run(f"{daily_command} --pday 20190202 --output {out}/again") == second_report
    assert (
        run(f"{daily_command} --pday 20190301 --output {out}/after-a-gap")["with_prior"]
        == 0
    )
    (superseded_path,) = run(f"list-superseded --table {tmp_path}/days")["superseded"]
    assert "pday=20190202" in superseded_path


def test_stored_cells_can_be_fetched_scanned_and_listed(spark, run, odd_dir, tmp_path):
    table_arg = f"--table {tmp_path}/cells"
    assert run(f"list-cell-families {table_arg}") is None
    run(f"put-cells --puts {odd_dir}/cell_puts.parquet {table_arg}")
    range_scan_rows = get_reference_rows(odd_dir, "cell_row_range_scan")
    expected_by_command = {
        "get-cells --row-keys rk0001,unknown": get_reference_rows(
            odd_dir, "cell_row_get"
        ),
        "scan-cells --families-below 2": get_reference_rows(
            odd_dir, "cell_family_scan"
        ),
        "scan-cells --up-to rk002": [
            row[1:] for row in range_scan_rows if row[0] == "up_to"
        ],
        "scan-cells --start rowkey_1 --stop rowkey_2": [
            row[1:] for row in range_scan_rows if row[0] == "range"
        ],
    }
    for index, (command, expected) in enumerate(expected_by_command.items()):
        assert run(f"{command} {table_arg} --output {tmp_path}/{index}") == {
            "cells": len(expected)
        }
        assert collect_rows(spark.read.parquet(f"{tmp_path}/{index}")) == expected
    families = [
        tuple(family.values())
        for family in run(f"list-cell-families {table_arg}")["families"]
    ]
    assert families == [row[:3] for row in get_reference_rows(odd_dir, "cell_families")]


@pytest.mark.parametrize(("option", "step"), [("", 1), ("--most-frequent-first", -1)])
def test_word_counts_are_sorted_across_part_files(
    run, as_if_large, text_file, out, option, step
):
    input_dir = text_file("texts", [" ".join([f"w{n}"] * n) for n in range(1, 31)])
    report = run(f"count-words --paths {input_dir} --output {out} {option}")
    assert report == {"distinct_words": 30, "words": 465}
    assert len(list(out.glob("part-*"))) > 1
    assert read_output_lines(out) == [f"(w{n},{n})" for n in range(1, 31)][::step]


def test_access_log_commands(run, text_file, out):
    log_dir = text_file("log", odd_rows.ACCESS_LOG[:4] + [""])
    assert run(f"count-visitors --paths {log_dir}") == {"pv": 5, "uv": 3}
    assert run(f"rank-referrers --paths {log_dir} --limit 1")["referrers"] == [
        {
            "referrer_rank": 1,
            "referrer": '"http://Host.example:80/news/1?next=/x"',
            "hits": 2,
        }
    ]
    assert run(f"parse-access-log --paths {log_dir} --output {out}") == {
        "accepted": 4,
        "rejected": 1,
    }
    partitions = sorted(path.name for path in (out / "requests").glob("log_day=*"))
    assert partitions == ["log_day=2019-01-30", "log_day=2019-02-01"]


def test_geolocation_commands_report_invalid_and_unmatched_records(
    spark, run, text_file, tmp_path, odd_dir
):
    log_dir = text_file("log", odd_rows.HTTP_LOG)
    ranges_dir = text_file("ranges", odd_rows.IP_RANGES)
    options = f"--paths {log_dir} --ranges {ranges_dir} --output {tmp_path}"
    expected_metrics = dict(
        rows=31, invalid_addresses=8, unmatched_addresses=2, unusable_range_lines=4
    )
    assert run(f"locate-requests {options}/located") == expected_metrics
    located_df = spark.read.parquet(f"{tmp_path}/located").drop("file_id")
    assert collect_rows(located_df) == [
        row[1:] for row in get_reference_rows(odd_dir, "ip_region_lookup")
    ]
    assert run(f"count-regional-visits {options}/visits") == expected_metrics | {
        "places": 7
    }
    visits_df = spark.read.parquet(f"{tmp_path}/visits")
    assert collect_rows(visits_df) == get_reference_rows(odd_dir, "visits_by_region")
    cities = [row[3] for row in get_reference_rows(odd_dir, "region_sorted_export")]
    assert run(f"export-requests-by-city {options}/sorted") == expected_metrics | {
        "exported": len(cities)
    }
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    assert [
        city for file in part_files for city in pq.read_table(file)["city"].to_pylist()
    ] == cities


def test_box_logs_are_parsed_into_text_files(run, text_file, out, odd_dir):
    log_dir = text_file("log", odd_rows.BOX_LOG)
    report = run(
        f"parse-box-log --paths {log_dir} --log-date 2019-02-01 --output {out}"
    )
    expected = [
        row[1:] for row in get_reference_rows(odd_dir, "box_log_parse") if row[0] == 1
    ]
    assert (
        sorted(tuple(json.loads(line).values())[1:] for line in read_output_lines(out))
        == expected
    )
    assert report == dict(
        rows=len(expected), details_without_header=1, details_without_fields=1
    )


@pytest.mark.parametrize("delimiter", ["data_log", ",{", "\n"])
def test_split_box_uploads_is_lossless(
    spark, run, as_if_large, text_file, out, delimiter
):
    log_dir = text_file("log", [*odd_rows.BOX_LOG, "ends in CRLF\r"])
    run(f"split-box-uploads --paths {log_dir} --delimiter '{delimiter}' --output {out}")
    records = [text for _, _, text in collect_rows(spark.read.parquet(str(out)))]
    assert records == (log_dir / "lines.txt").read_bytes().decode().split(delimiter)


def test_members_are_loaded_and_invalid_lines_reported(run, text_file, out):
    members_dir = text_file("members", ["id name age", "1 Ann 31"])
    assert run(f"load-members --paths {members_dir} --output {out}") == {
        "persons": 1,
        "invalid_lines": {"count": 1, "examples": ["id name age"]},
    }


def test_members_are_appended_to_catalog_table(spark, run, text_file):
    members_dir = text_file("members", ["1 Ann 31", "x"])
    assert run(f"append-members --paths {members_dir}") == {"rows_in_table": 2}
    assert run(f"append-members --paths {members_dir}") == {"rows_in_table": 4}
    assert (
        collect_rows(spark.table("person"))
        == [(1, "Ann", 31)] * 2 + [(None, None, None)] * 2
    )
