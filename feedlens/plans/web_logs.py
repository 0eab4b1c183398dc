"""Queries over a web server's access log and a network operator's request log.

The jobs in :mod:`feedlens.jobs.web_logs` read these logs as text files and count invalid lines.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import access_log, geolocation, sketches
from feedlens.plans import inputs
from feedlens.sources.tables import read_table
from feedlens.sources.warehouse import write_table
from feedlens.stores import store_requests
from feedlens.workspace import scratch_path


def _read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def access_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and unique visitors in the access log."""
    return access_log.count_page_views_and_visitors(_read_access_lines(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent referrers."""
    return access_log.top_referrers(_read_access_lines(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by referrer host and first path segment."""
    return access_log.aggregate_referrer_hosts(_read_access_lines(spark, data_dir))


def access_log_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write parsed requests, partitioned by UTC day, to ``output`` alongside malformed lines."""
    output = output or scratch_path(spark, "requests")
    return store_requests(_read_access_lines(spark, data_dir), output).accepted.drop(
        "log_day"
    )


def access_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views, exact unique visitors and bytes served, per day and overall."""
    return access_log.aggregate_daily_traffic(
        access_log.parse_requests(_read_access_lines(spark, data_dir))
    )


def access_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize requests by visitor, with each session's entry page, exit page and referrer."""
    requests = access_log.parse_requests(_read_access_lines(spark, data_dir))
    return access_log.sessionize(requests, gap_seconds)


def approx_daily_uv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to ``output`` and estimate unique visitors per day and overall."""
    requests = access_log.parse_requests(_read_access_lines(spark, data_dir))
    output = output or scratch_path(spark, "visitor-sketches")
    daily_sketches = write_table(
        sketches.build_daily_visitor_sketches(requests), output
    )
    return sketches.estimate_visitors(daily_sketches)


def ip_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the network operator's requests with city and coordinates by IP address."""
    lines = read_table(spark, data_dir, "http_log")
    ip_index = inputs.load_ip_range_index(spark, data_dir)
    return geolocation.geolocate_requests(lines, ip_index).drop("line")


def visits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the network operator's requests by city and coordinates for a heat map."""
    return geolocation.count_visits_by_location(ip_region_lookup(spark, data_dir))


def region_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geolocated requests to ``output``, sorted by city and then by log order."""
    sorted_requests = geolocation.sort_by_city(ip_region_lookup(spark, data_dir))
    return write_table(
        sorted_requests, output or scratch_path(spark, "requests-by-city")
    )


def region_category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's news category interest to the average, geolocating clicks by IP."""
    return geolocation.compute_regional_interest(
        inputs.read_clicks(spark, data_dir),
        inputs.read_metadata(spark, data_dir),
        inputs.load_ip_range_index(spark, data_dir),
    )
