"""Web server access log analysis: page views, visitors, referrers and a typed request table.

The basic counts extract fields from ``line`` by position, without validation. The request table and
the reports built on it include only well-formed lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.network import is_web_url, url_host, url_section
from feedlens.functions.text import matches_fully, split_literal
from feedlens.functions.times import to_utc_date
from feedlens.operators.ranking import top_n_overall

ALL_DAYS = "all"
_MISSING_VALUE = "-"
_REFERRER_FIELD_INDEX = 10

# The combined log format: ip A B [time] "method path protocol" status bytes "referrer" "agent".
_TOKEN = '[^ "]++'
_QUOTED = '"[^"]*+"'
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_TIME = "[0-9]{2}/" + _MONTH + "/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4}"
_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
_TIME_LENGTH = len("01/Jan/2019:00:00:00 +0000")
_LINE_REGEX = (
    rf'{_TOKEN} {_TOKEN} {_TOKEN} \[{_TIME}\] "{_TOKEN} {_TOKEN} {_TOKEN}" '
    rf"[0-9]{{3}} (?:-|[0-9]{{1,18}}) {_QUOTED} {_QUOTED}"
)


def _extract_client() -> Column:
    return F.substring_index("line", " ", 1)


def _extract_referrer() -> Column:
    return F.get(split_literal(F.rtrim("line"), " "), _REFERRER_FIELD_INDEX)


def count_page_views_and_visitors(lines: DataFrame) -> DataFrame:
    """Return one row with the line count (``pv``) and the distinct client count (``uv``)."""
    per_client = lines.groupBy(_extract_client()).agg(F.count("*").alias("lines"))
    return per_client.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("pv"), F.count("*").alias("uv")
    )


def top_referrers(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top referrers by ``hits`` with ``referrer_rank``, keeping the logged quotes."""
    hits = (
        lines.select(evaluate_once(_extract_referrer()).alias("referrer"))
        .filter(F.col("referrer") != f'"{_MISSING_VALUE}"')
        .groupBy("referrer")
        .agg(F.count("*").alias("hits"))
    )
    return top_n_overall(hits, "hits", "referrer", limit, "referrer_rank")


def aggregate_referrer_hosts(lines: DataFrame) -> DataFrame:
    """Count ``hits`` and distinct ``visitors`` per referrer host and first path segment."""
    url = F.col("url")
    return (
        lines.withColumn(
            "url", evaluate_once(F.replace(_extract_referrer(), F.lit('"')))
        )
        .filter(is_web_url(url))
        .groupBy(url_host(url).alias("host"), url_section(url).alias("section"))
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(_extract_client()).alias("visitors"),
        )
    )


def _with_request_time(lines: DataFrame) -> DataFrame:
    """Add ``requested_at``, which is null for malformed lines and invalid timestamps."""
    line_prefix = F.substring_index("line", '] "', 1)
    time_str = F.substring(line_prefix, -_TIME_LENGTH, _TIME_LENGTH)
    timestamp = F.when(
        matches_fully(F.col("line"), _LINE_REGEX),
        F.try_to_timestamp(time_str, F.lit(_TIME_PATTERN)),
    )
    return lines.withColumn("requested_at", evaluate_once(timestamp))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed requests, preserving columns other than ``line``."""
    line_parts = split_literal(F.col("line"), '"')
    request_fields = split_literal(line_parts[1], " ")
    response_fields = split_literal(line_parts[2], " ")
    return (
        _with_request_time(lines)
        .filter(F.col("requested_at").isNotNull())
        .select(
            *lines.drop("line").columns,
            _extract_client().alias("ip"),
            "requested_at",
            request_fields[0].alias("method"),
            request_fields[1].alias("path"),
            response_fields[1].cast("int").alias("status"),
            response_fields[2].try_cast("bigint").alias("bytes_sent"),
            F.nullif(line_parts[3], F.lit(_MISSING_VALUE)).alias("referrer"),
            line_parts[5].alias("agent"),
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_requests`."""
    return (
        _with_request_time(lines)
        .filter(F.col("requested_at").isNull())
        .drop("requested_at")
    )


def aggregate_daily_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate page views, exact unique visitors and bytes per UTC ``log_day`` and overall."""
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("pv", "bytes_sent")
    ]
    visitor_count = F.count("*").alias("uv")
    per_day_and_ip = (
        requests.withColumn("pv", F.lit(1))
        .groupBy(to_utc_date(F.col("requested_at")).alias("day"), "ip")
        .agg(*sum_exprs)
    )
    daily = per_day_and_ip.groupBy(F.col("day").cast("string").alias("log_day")).agg(
        *sum_exprs, visitor_count
    )
    total = per_day_and_ip.groupBy("ip").agg(*sum_exprs).agg(*sum_exprs, visitor_count)
    combined = daily.unionByName(total.withColumn("log_day", F.lit(ALL_DAYS)))
    return combined.select("log_day", "pv", "uv", "bytes_sent")


def sessionize(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each visitor's requests into sessions at inactivity gaps longer than ``gap_seconds``.

    A session boundary cannot fall within a time bucket as short as the gap, so requests are
    pre-aggregated per bucket. This reduces even a crawler's history to a few rows per hour.
    """
    request = F.struct("requested_at", "file_id", "line_no", "path", "referrer")
    time_bucket = F.floor(F.unix_seconds("requested_at") / (gap_seconds + 1))
    visitor_window = Window.partitionBy("ip").orderBy("stretch")
    previous_end = F.lag(F.unix_seconds("last.requested_at")).over(visitor_window)
    idle_seconds = F.unix_seconds("first.requested_at") - previous_end
    return (
        requests.groupBy("ip", time_bucket.alias("stretch"))
        .agg(
            F.min(request).alias("first"),
            F.max(request).alias("last"),
            F.count("*").alias("pv"),
        )
        .withColumn("opens", idle_seconds.isNull() | (idle_seconds > gap_seconds))
        .withColumn("session_no", F.count_if("opens").over(visitor_window))
        .groupBy("ip", "session_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("pv").alias("pv"),
        )
        .select(
            "ip",
            "session_no",
            F.col("first.requested_at").alias("started_at"),
            F.col("last.requested_at").alias("ended_at"),
            "pv",
            F.col("first.path").alias("entry_path"),
            F.col("last.path").alias("exit_path"),
            F.col("first.referrer").alias("entry_referrer"),
        )
    )
