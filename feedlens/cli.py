"""Command-line interface: ``python -m feedlens <job> --option value ...``.

Each job function is exposed as a subcommand, with its parameters as options. The job report is
printed as JSON. Failures are logged and exit with status 1 so that a scheduler can alert on them.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from feedlens.jobs import (
    box_logs,
    cells,
    persons,
    profiles,
    queries,
    streams,
    tables,
    web_logs,
)
from feedlens.session import ROCKSDB_STATE_SETTINGS, build_session
from feedlens.sources.database import Database
from feedlens.streaming.sinks import Destination
from feedlens.workspace import released_afterwards

JOBS = (
    profiles.build_profiles,
    profiles.build_daily_profiles,
    profiles.build_broker_profiles,
    profiles.build_history_profiles,
    queries.run_query,
    tables.load_catalogue,
    tables.merge_day_of_logs,
    tables.list_superseded,
    tables.extract_topics,
    tables.decode_events,
    tables.import_table,
    cells.put_cells,
    cells.get_cells,
    cells.scan_cells,
    cells.list_cell_families,
    web_logs.count_words,
    web_logs.count_visitors,
    web_logs.rank_referrers,
    web_logs.parse_access_log,
    web_logs.locate_requests,
    web_logs.export_requests_by_city,
    web_logs.count_regional_visits,
    box_logs.parse_box_log,
    box_logs.split_box_uploads,
    persons.load_members,
    persons.append_members,
    persons.export_members,
    streams.stream_words,
    streams.stream_interactions,
    streams.stream_categories,
    streams.stream_visitors,
    streams.stream_regions,
)

# Help text is shared because each option has the same meaning across jobs.
OPTION_HELP = {
    "agent": "a folder in which a log agent's Parquet files of binary events arrive",
    "article_days": "how many days of articles to read",
    "article_topic": "the topic with article metadata",
    "as_of": "the time that ages count from, such as 2019-02-01T00:00:00Z; if optional, now",
    "broker": "kafka://host:port, or a Parquet archive of the broker's topics",
    "checkpoint": "the folder for the stream's progress; using it again resumes the stream",
    "click_days": "how many days of clicks to read",
    "click_topic": "the topic with clicks",
    "clicks": "comma-separated paths of JSON-lines click logs",
    "data_dir": "the folder that holds the tables, each as <name>.parquet",
    "database": "a JSON file with the database's url, properties and connections",
    "days": "how many days to read, back from the as-of time",
    "delimiter": "the token that ends an upload",
    "families_below": "only column families that sort before this",
    "feed": "the feed that the input belongs to, such as news or video",
    "files": "how many files to write",
    "folder": "the folder in which log files arrive",
    "interval": 'the time between batches, such as "5 seconds"; without it, stop when caught up',
    "inview_days": "how many days of exposures to read",
    "inview_topic": "the topic with exposures",
    "inviews": "comma-separated paths of JSON-lines exposure logs",
    "kind": "the kind of profile",
    "limit": "the length of the list",
    "line_format": "how a device's line is written",
    "log_date": "the date that marks the records, as yyyy-MM-dd",
    "max_lateness": 'close windows this long after their end, such as "1 hour"; without it, never',
    "metadata": "comma-separated paths of JSON-lines article or video metadata",
    "most_frequent_first": "sort from the most frequent word instead of the rarest",
    "output": "the folder to write to",
    "parameters": 'further parameters of the query as JSON, such as {"gap_seconds": 600}',
    "paths": "comma-separated text files, folders or patterns",
    "pday": "the day of the run, or on which the logs arrived, as yyyyMMdd",
    "preview_rows": "how many changed rows to print after every batch",
    "puts": "comma-separated paths of Parquet files with one row per written cell",
    "query": "the query's name",
    "ranges": "the pipe-separated file of address ranges",
    "replace": "replace the content of an existing table",
    "result": "what to keep current",
    "row_keys": "comma-separated row keys",
    "slide_seconds": "the seconds from one window to the next; by default their length",
    "source": "kafka://host:port, or a Parquet archive of the broker's topics",
    "split_by": "the integer column to divide the read by; by default the first one",
    "start": "the first row key",
    "statistics": "the folder of a daily table that gets a summary of every entry",
    "stop": "the row key to stop before",
    "strict": "fail on a malformed message",
    "table": "the stored table's folder, or the table's name in the catalog or database",
    "text": "a folder in which text files arrive, or socket://host:port",
    "topic": "the topic with clicks",
    "topics": "comma-separated topics",
    "up_to": "the last row key",
    "window_seconds": "the length of a window",
}

logger = logging.getLogger("feedlens")


def database_file(path: str) -> Database:
    """Load connection settings from a JSON file to keep passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))


_PARSERS = {datetime: datetime.fromisoformat, Database: database_file, dict: json.loads}


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, or one option per field for a ``Destination``."""
    annotation = parameter.annotation
    if annotation is Destination:
        for field in inspect.signature(Destination).parameters.values():
            _add_cli_option(parser, field)
        return
    kwargs = {"help": OPTION_HELP[parameter.name]}
    if annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Literal:
        kwargs |= {"choices": get_args(annotation), "metavar": parameter.name.upper()}
        kwargs["help"] += ": %(choices)s"
    else:
        value_type = (get_args(annotation) or [annotation])[0]
        kwargs["type"] = _PARSERS.get(value_type, value_type)
    if parameter.default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
        kwargs["help"] += " (default: %(default)s)" if parameter.default else ""
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_cli_option(subparser, parameter)
    return parser


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    """Parse CLI arguments and return the selected job and its keyword arguments."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if "destination" in inspect.signature(job).parameters:
        fields = {
            name: options.pop(name)
            for name in inspect.signature(Destination).parameters
        }
        options["destination"] = Destination(**fields)
    return job, options


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status, creating a Spark session if none is given."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job, options = parse_command(argv)
    try:
        spark = spark or build_session(
            f"feedlens {job.__name__}", settings=ROCKSDB_STATE_SETTINGS
        )
        with released_afterwards(spark):
            report = job(spark, **options)
    except Exception:
        logger.exception("%s failed", job.__name__)
        return 1
    print(json.dumps(report, ensure_ascii=False, indent=2))
    return 0
