"""Text file jobs: word counts, web access logs and a network operator's request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.filesystem import Folder
from feedlens.jobs.reports import Report, RowCountObserver
from feedlens.operators import access_log, geolocation, words
from feedlens.sources.text_files import read_lines, read_numbered_lines, write_lines
from feedlens.sources.warehouse import write_table
from feedlens.stores import store_requests
from feedlens.workspace import materialize_with_metrics


def count_words(
    spark: SparkSession, paths: str, output: str, most_frequent_first: bool = False
) -> Report:
    """Count the words in text files and write globally sorted (word,count) lines."""
    Folder(spark, output).require_absent()
    counts_df, metrics = materialize_with_metrics(
        words.count_words(read_lines(spark, paths)),
        "word-counts",
        distinct_words=F.count("*"),
        words=F.coalesce(F.sum("occurrences"), F.lit(0)),
    )
    write_lines(
        words.format_word_counts(counts_df, most_frequent_first), "line", output
    )
    return metrics


def count_visitors(spark: SparkSession, paths: str) -> Report:
    """Count page views and unique visitors in access log files."""
    return (
        access_log.count_page_views_and_visitors(read_lines(spark, paths))
        .first()
        .asDict()
    )


def rank_referrers(spark: SparkSession, paths: str, limit: int = 5) -> Report:
    """List the most frequent referrers in access log files."""
    top_referrers_df = access_log.top_referrers(read_lines(spark, paths), limit)
    return {"referrers": [row.asDict() for row in sorted(top_referrers_df.collect())]}


def parse_access_log(spark: SparkSession, paths: str, output: str) -> Report:
    """Parse access logs into a typed table partitioned by day and quarantine malformed lines."""
    return store_requests(read_numbered_lines(spark, paths), output).counts()


def _geolocate_logs(
    spark: SparkSession, lines_df: DataFrame, ranges: str
) -> tuple[RowCountObserver, Report]:
    range_lines_df = read_numbered_lines(spark, ranges)
    geolocated_df = geolocation.geolocate_requests(
        lines_df, geolocation.IpRangeIndex(range_lines_df)
    )
    is_valid = F.isnotnull("ip_number")
    is_unmatched = is_valid & F.isnull("city")
    observer = RowCountObserver(
        geolocated_df, invalid_addresses=~is_valid, unmatched_addresses=is_unmatched
    )
    invalid_ranges_df = geolocation.parse_ranges(range_lines_df).filter(
        ~F.col("usable")
    )
    return observer, {"unusable_range_lines": invalid_ranges_df.count()}


def locate_requests(
    spark: SparkSession, paths: str, ranges: str, output: str
) -> Report:
    """Geolocate pipe-delimited request logs using an IP range file and write one row per line."""
    Folder(spark, output).require_absent()
    observer, report = _geolocate_logs(spark, read_numbered_lines(spark, paths), ranges)
    write_table(observer.rows.drop("line"), output)
    return observer.result() | report


def export_requests_by_city(
    spark: SparkSession, paths: str, ranges: str, output: str
) -> Report:
    """Write the geolocated lines of pipe-delimited request logs, globally sorted by city."""
    Folder(spark, output).require_absent()
    observer, report = _geolocate_logs(spark, read_numbered_lines(spark, paths), ranges)
    output_df = write_table(geolocation.sort_by_city(observer.rows), output)
    return observer.result() | report | {"exported": output_df.count()}


def count_regional_visits(
    spark: SparkSession, paths: str, ranges: str, output: str
) -> Report:
    """Write visit counts per city and coordinates from pipe-delimited logs, sorted by city."""
    Folder(spark, output).require_absent()
    observer, report = _geolocate_logs(spark, read_lines(spark, paths), ranges)
    visits_df = geolocation.count_visits_by_location(observer.rows)
    output_df = write_table(visits_df.orderBy(*geolocation.LOCATION_COLUMNS), output)
    return observer.result() | report | {"places": output_df.count()}
