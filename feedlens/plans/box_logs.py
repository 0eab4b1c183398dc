"""Queries on logs uploaded by set-top boxes.

The jobs in :mod:`feedlens.jobs.box_logs` run the same logic on raw text files and write the result.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import box_log
from feedlens.sources.tables import read_table

# Default date used as the record marker.
LOG_DATE = "2019-02-01"


def _read_records(spark: SparkSession, data_dir: str, log_date: str) -> DataFrame:
    return box_log.split_records(read_table(spark, data_dir, "box_log"), log_date)


def box_log_uploads(
    spark: SparkSession, data_dir: str, delimiter: str = box_log.UPLOAD_DELIMITER
) -> DataFrame:
    """Return one multi-line upload per row, splitting on ``delimiter`` instead of line breaks."""
    return box_log.split_uploads(read_table(spark, data_dir, "box_log"), delimiter)


def box_record_kinds(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Count the header, detail, diagnostic and fragment records in each file."""
    return box_log.count_records_by_kind(_read_records(spark, data_dir, log_date))


def box_header_fields(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Parse each distinct header into key-value pairs."""
    return box_log.parse_header_fields(_read_records(spark, data_dir, log_date))


def box_details(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Join each detail record to its preceding header. A resent upload replaces the earlier one."""
    return box_log.join_details_to_headers(
        box_log.number_records(_read_records(spark, data_dir, log_date))
    )


def box_log_parse(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Parse each viewing record into a row of attributes, including those of its set-top box."""
    return box_log.parse_attributes(box_details(spark, data_dir, log_date), log_date)


def box_program_watch_time(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Aggregate play count, audience size and watch time per program."""
    return box_log.aggregate_program_watch_time(
        box_log_parse(spark, data_dir, log_date)
    )


def box_app_usage(
    spark: SparkSession, data_dir: str, log_date: str = LOG_DATE
) -> DataFrame:
    """Aggregate usage time per app and set-top box type."""
    return box_log.aggregate_app_usage(box_log_parse(spark, data_dir, log_date))
