"""Parse numbered set-top box log lines into uploads, details, attribute rows and usage reports.

Each record in a line is prefixed with the log date and a space. A *header* record is a query string
that describes the box and may include the first detail after ``data=``. Subsequent *detail*
records, on the same or later lines, belong to that header. When a box resends an upload with the
same header, the later upload supersedes the earlier one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.network import query_fields, query_value
from feedlens.functions.text import (
    is_non_empty,
    extract_second_field,
    split_literal,
    parse_unsigned_long,
    remove_prefix,
)
from feedlens.functions.times import parse_compact_time
from feedlens.operators.lookups import Lookup
from feedlens.operators.sequences import line_block_id, with_running_sums_per_file
from feedlens.workspace import materialize

UPLOAD_DELIMITER = "data_log"

# Records are classified by length, or by a package name or diagnostic prefix.
_MAX_FRAGMENT_LENGTH = 10
_DETAIL_START = "^(?:com|tv|net)"
_DIAGNOSTIC_START = "^(?:deviceProp|debugInfo)"
_FIRST_DETAIL_MARKER = "data="
_FIELD_LIST_MARKER = ",{"

# Detail variants keyed by first-field prefix. Each maps attribute names to field numbers.
_VARIANTS = {
    "1={year}": {"start_time": 1, "end_time": 2},
    "1=null": {"start_time": 5, "end_time": 6},
    "1=qiyi": {"origin": 1, "program_name": 3, "total_duration": 4, "duration": 5},
}
_DETAIL_ATTRIBUTES = list(
    dict.fromkeys(name for fields in _VARIANTS.values() for name in fields)
)
# Maps output attribute names to header query keys.
_HEADER_ATTRIBUTES = {
    "client_type": "clienttype",
    "mac_line": "macline",
    "version": "version",
}


def split_uploads(lines: DataFrame, delimiter: str = UPLOAD_DELIMITER) -> DataFrame:
    """Split each file's text on ``delimiter`` into numbered records that may span lines.

    Lines are assumed to end in LF. Joining a file's records with the delimiter restores its text.
    Multiline records are concatenated per block first, so the final task only merges the blocks.
    """
    if not delimiter or "\n" in delimiter[:-1]:
        raise ValueError("the delimiter must not be empty or reach across a line break")
    split_lines = lines.select(
        "file_id",
        "line_no",
        split_literal(F.concat("line", F.lit("\n")), delimiter).alias("pieces"),
    )
    delimiter_count = F.size("pieces") - 1
    record_no = F.col("cuts_before") + F.col("index") + 1

    def concat_in_order(order_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, "piece")))["piece"], ""
        )

    return (
        with_running_sums_per_file(split_lines, {"cuts_so_far": delimiter_count})
        .withColumn("cuts_before", F.col("cuts_so_far") - delimiter_count)
        .select(
            "file_id",
            "line_no",
            "cuts_before",
            F.posexplode("pieces").alias("index", "piece"),
        )
        .groupBy(
            "file_id", record_no.alias("record_no"), line_block_id(lines).alias("block")
        )
        .agg(concat_in_order("line_no").alias("piece"))
        .groupBy("file_id", "record_no")
        .agg(concat_in_order("block").alias("record_text"))
    )


def split_records(lines: DataFrame, log_date: str) -> DataFrame:
    """Split lines into one row per record, with its ``kind``, ``header`` and ``detail``.

    The kinds are header, detail, diagnostic and fragment. ``record_no`` is the index in the line.
    """
    record, kind = F.col("record"), F.col("kind")
    record_kind = (
        F.when(F.length(record) <= _MAX_FRAGMENT_LENGTH, "fragment")
        .when(record.rlike(_DETAIL_START), "detail")
        .when(record.rlike(_DIAGNOSTIC_START), "diagnostic")
        .otherwise("header")
    )
    header = F.when(
        kind == "header", F.substring_index(record, _FIRST_DETAIL_MARKER, 1)
    )
    first_detail = F.nullif(
        extract_second_field(record, _FIRST_DETAIL_MARKER), F.lit("")
    )
    detail = F.when(kind == "header", first_detail).when(kind == "detail", record)
    records = F.posexplode(split_literal(F.col("line"), f"{log_date} ")).alias(
        "record_no", "record"
    )
    return (
        lines.select("file_id", "line_no", records)
        .filter(record != "")
        .withColumn("kind", evaluate_once(record_kind))
        .withColumns({"header": header, "detail": detail})
        .drop("record")
    )


def count_records_by_kind(records: DataFrame) -> DataFrame:
    """Count ``records`` per file and kind."""
    return records.groupBy("file_id", "kind").agg(F.count("*").alias("records"))


def parse_header_fields(records: DataFrame) -> DataFrame:
    """Explode each file's distinct headers into one row per ``field_key`` with its ``field_value``."""
    fields = F.inline(query_fields(F.col("header"))).alias("field_key", "field_value")
    headers = (
        records.filter(F.col("kind") == "header").select("file_id", "header").distinct()
    )
    return headers.select("file_id", "header", fields)


def number_records(records: DataFrame) -> DataFrame:
    """Materialize the headers and details with a running count of each per file.

    ``group_no`` counts headers, so it is 0 for details that precede the file's first header.
    """
    counters = {
        "group_no": F.isnotnull("header").cast("int"),
        "details_so_far": F.isnotnull("detail").cast("int"),
    }
    headers_and_details = records.filter(F.col("kind").isin("header", "detail")).drop(
        "kind"
    )
    numbered_records = with_running_sums_per_file(
        headers_and_details, counters, order_in_line=["record_no"]
    )
    return materialize(numbered_records.drop("line_no", "record_no"), "box-records")


def join_details_to_headers(numbered_records: DataFrame) -> DataFrame:
    """Return each ``detail`` of a header's latest upload, with its ``header`` and ``detail_no``."""
    detail_offset = F.col("details_so_far") - F.isnotnull("detail").cast("int")
    latest_uploads = (
        numbered_records.filter(F.isnotnull("header"))
        .groupBy("file_id", "header")
        .agg(
            F.max("group_no").alias("group_no"),
            F.max(detail_offset).alias("details_before"),
        )
    )
    details = numbered_records.filter(F.isnotnull("detail")).drop("header")
    detail_no = F.col("details_so_far") - F.col("details_before")
    return (
        Lookup(latest_uploads, ["file_id", "group_no"], "last-uploads")
        .join(details, spread_by=["details_so_far"])
        .select("file_id", "header", detail_no.alias("detail_no"), "detail")
    )


def count_invalid_details(numbered_records: DataFrame) -> DataFrame:
    """Return one row counting details with no preceding header and details with no field list."""
    return numbered_records.filter(F.isnotnull("detail")).agg(
        F.count_if(F.col("group_no") == 0).alias("details_without_header"),
        F.count_if(~F.col("detail").contains(_FIELD_LIST_MARKER)).alias(
            "details_without_fields"
        ),
    )


def _extract_attribute(name: str, fields: Column, year: str) -> Column:
    """Extract an attribute. It is empty if a known variant lacks it and null for unknown variants."""
    variant_exprs = []
    for prefix, field_numbers in _VARIANTS.items():
        field_no = field_numbers.get(name)
        value = (
            remove_prefix(F.get(fields, field_no - 1), f"{field_no}=")
            if field_no
            else F.lit("")
        )
        variant_exprs.append(
            F.when(F.get(fields, 0).startswith(prefix.format(year=year)), value)
        )
    return F.coalesce(*variant_exprs).alias(name)


def parse_attributes(details: DataFrame, log_date: str) -> DataFrame:
    """Parse each detail with a field list into a row of string attributes, including its header's."""
    field_list = extract_second_field(F.col("detail"), _FIELD_LIST_MARKER)
    return (
        details.filter(F.col("detail").contains(_FIELD_LIST_MARKER))
        .withColumn("fields", evaluate_once(split_literal(field_list, ",")))
        .select(
            "file_id",
            "header",
            "detail_no",
            F.substring_index("detail", _FIELD_LIST_MARKER, 1).alias("package_name"),
            *[
                _extract_attribute(name, F.col("fields"), log_date[:4])
                for name in _DETAIL_ATTRIBUTES
            ],
            *[
                query_value(F.col("header"), key).alias(name)
                for name, key in _HEADER_ATTRIBUTES.items()
            ],
            F.lit(log_date).alias("dt"),
        )
    )


def aggregate_program_watch_time(attributes: DataFrame) -> DataFrame:
    """Aggregate plays, distinct boxes, seconds watched and mean completion rate per program."""
    watched_seconds = parse_unsigned_long(F.col("duration"), 9)
    total_seconds = parse_unsigned_long(F.col("total_duration"), 9)
    return (
        attributes.filter(
            is_non_empty(F.col("program_name"))
            & watched_seconds.isNotNull()
            & (total_seconds > 0)
        )
        .groupBy("program_name")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("mac_line").alias("boxes"),
            F.sum(watched_seconds).alias("watched_seconds"),
            F.avg(F.least(watched_seconds / total_seconds, F.lit(1.0))).alias(
                "completion"
            ),
        )
    )


def aggregate_app_usage(attributes: DataFrame) -> DataFrame:
    """Aggregate uses, distinct boxes, and total and maximum duration per app and client type."""
    start, end = (
        F.unix_seconds(parse_compact_time(F.col(c))) for c in ("start_time", "end_time")
    )
    return (
        attributes.withColumn("seconds", evaluate_once(end - start))
        .filter(F.col("seconds") >= 0)
        .groupBy(
            "package_name",
            F.coalesce("client_type", F.lit("unknown")).alias("client_type"),
        )
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct("mac_line").alias("boxes"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )
