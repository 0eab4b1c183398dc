"""Jobs that process raw set-top box log files."""

from pyspark.sql import SparkSession

from feedlens.filesystem import Folder
from feedlens.jobs.reports import Report, RowCountObserver
from feedlens.operators import box_log
from feedlens.sources.text_files import read_numbered_lines, read_records
from feedlens.sources.warehouse import write_table


def parse_box_log(
    spark: SparkSession, paths: str, log_date: str, output: str
) -> Report:
    """Parse raw set-top box logs for one date (yyyy-MM-dd) into JSON-lines files."""
    Folder(spark, output).require_absent()
    records = box_log.split_records(read_numbered_lines(spark, paths), log_date)
    numbered_df = box_log.number_records(records)
    observer = RowCountObserver(
        box_log.parse_attributes(box_log.join_details_to_headers(numbered_df), log_date)
    )
    observer.rows.write.json(output, ignoreNullFields=False)
    return (
        observer.result() | box_log.count_invalid_details(numbered_df).first().asDict()
    )


def split_box_uploads(
    spark: SparkSession,
    paths: str,
    output: str,
    delimiter: str = box_log.UPLOAD_DELIMITER,
) -> Report:
    """Split raw set-top box logs on the delimiter and write a table with one row per upload."""
    Folder(spark, output).require_absent()
    return {
        "records": write_table(read_records(spark, paths, delimiter), output).count()
    }
