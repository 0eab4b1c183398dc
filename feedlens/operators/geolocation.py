"""IPv4 geolocation using an IP range directory, and the regional reports built on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.network import MAX_IPV4, ipv4_number
from feedlens.functions.text import (
    is_non_empty,
    extract_second_field,
    split_literal,
    parse_unsigned_long,
)
from feedlens.functions.times import parse_compact_time
from feedlens.operators.content import ITEM_KEYS, NEWS, extract_item_features
from feedlens.operators.interactions import usable_events
from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import number_rows
from feedlens.workspace import materialize, materialize_with_metrics

LOCATION_COLUMNS = ["city", "x", "y"]

# Zero-based field positions in a pipe-delimited directory line.
_RANGE_FIELDS = {"start": 2, "end": 3, "city": 7, "x": 13, "y": 14}

# Typical ranges use buckets of 2**12 addresses; very wide ranges use buckets of 2**22.
# Either way, a range explodes into at most about a thousand buckets.
_NARROW_BITS = 12
_WIDE_BITS = 22


def parse_ranges(lines: DataFrame) -> DataFrame:
    """Parse directory lines into ``start``, ``end`` and location; flag complete rows ``usable``."""
    fields = {name: F.get("fields", index) for name, index in _RANGE_FIELDS.items()}
    return (
        lines.withColumn("fields", evaluate_once(split_literal(F.col("line"), "|")))
        .select(
            "line_no",
            *[
                parse_unsigned_long(fields[bound], 10).alias(bound)
                for bound in ("start", "end")
            ],
            *[fields[name].alias(name) for name in LOCATION_COLUMNS],
        )
        .withColumn(
            "usable", F.isnotnull("start") & F.isnotnull("end") & F.isnotnull("y")
        )
    )


def _bucket_id(address: Column, bits: int) -> Column:
    """Return the bucket id for ``address``. Ids never collide across bucket widths."""
    return F.shiftright(address + MAX_IPV4 + 1, bits)


def _bucket_ranges(ranges: DataFrame) -> DataFrame:
    """Collect the ``ranges`` that overlap each ``bucket``, clipped to the bucket's bounds.

    Ranges with identical clipped bounds are deduplicated, keeping the highest-priority one.
    """
    start = F.col("start")
    end = F.least("end", F.lit(MAX_IPV4))
    is_wide = end - start >= 2**_WIDE_BITS
    wide_buckets, narrow_buckets = (
        F.sequence(_bucket_id(start, bits), _bucket_id(end, bits))
        for bits in (_WIDE_BITS, _NARROW_BITS)
    )
    width = F.when(is_wide, 2**_WIDE_BITS).otherwise(2**_NARROW_BITS)
    bucket_start = F.col("bucket") * width - (MAX_IPV4 + 1)
    return (
        ranges.filter(F.col("usable") & (start <= end))
        .withColumn(
            "bucket", F.explode(F.when(is_wide, wide_buckets).otherwise(narrow_buckets))
        )
        .groupBy(
            "bucket",
            F.greatest(start, bucket_start).alias("low"),
            F.least(end, bucket_start + width - 1).alias("high"),
        )
        .agg(F.max(F.struct("start", "line_no", *LOCATION_COLUMNS)).alias("entry"))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("entry", "low", "high")).alias("ranges"))
    )


def _split_into_segments(buckets: DataFrame) -> DataFrame:
    """Split each bucket into contiguous, non-overlapping ``[low, next)`` segments.

    A segment's ``entry`` is the highest-priority range covering it, or null if there is none.
    """

    def build_segment(low: Column, index: Column) -> Column:
        covering_ranges = F.filter("ranges", lambda r: low.between(r["low"], r["high"]))
        next_low = F.coalesce(F.get("cuts", index + 1), F.lit(MAX_IPV4 + 1))
        best_match = F.array_max(covering_ranges["entry"])
        return F.struct(
            low.alias("low"), next_low.alias("next"), best_match.alias("entry")
        )

    starts = F.array_prepend("ranges.low", 0)
    stops = F.transform("ranges.high", lambda high: high + 1)
    with_boundaries = buckets.withColumn(
        "cuts", evaluate_once(F.sort_array(F.array_union(starts, stops)))
    )
    return with_boundaries.select(
        "bucket", F.inline(F.transform("cuts", build_segment))
    )


class IpRangeIndex:
    """An index of IP ranges that turns address lookups into equi-joins.

    When ranges overlap, the highest start takes priority, with ties broken by highest ``line_no``.
    """

    def __init__(self, lines: DataFrame):
        self._index = Lookup(
            _split_into_segments(_bucket_ranges(parse_ranges(lines))),
            ["bucket"],
            "addresses",
        )

    def locate(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``ip_number``, ``city``, ``x`` and ``y`` to a table or stream with an ``ip`` column.

        Each input row yields exactly one output row, with nulls for invalid or unmatched addresses.
        ``spread_by`` lists the salting columns, which should vary across a hot address's rows.
        """
        address = F.col("ip_number")
        in_segment = (F.col("low") <= address) & (address < F.col("next"))
        geolocated = df.withColumn("ip_number", evaluate_once(ipv4_number(F.col("ip"))))
        for match_col, bits in (("narrow", _NARROW_BITS), ("wide", _WIDE_BITS)):
            bucketed = geolocated.withColumn("bucket", _bucket_id(address, bits))
            geolocated = (
                self._index.join(bucketed, spread_by, "left", condition=in_segment)
                .withColumnRenamed("entry", match_col)
                .drop("low", "next")
            )
        best_match = F.greatest("narrow", "wide")
        return geolocated.select(
            *df.columns,
            address,
            *[best_match[name].alias(name) for name in LOCATION_COLUMNS],
        )


def geolocate_requests(lines: DataFrame, ip_index: IpRangeIndex) -> DataFrame:
    """Add ``ip``, ``ip_number`` and location to each ``time|ip|...`` line of the operator's log."""
    requests = lines.withColumn("ip", extract_second_field(F.col("line"), "|"))
    return ip_index.locate(requests, spread_by=lines.columns)


def parse_request_time(line: Column) -> Column:
    """Parse a request line's leading yyyyMMddHHmmssSSS timestamp, returning null if invalid."""
    return parse_compact_time(F.substring_index(line, "|", 1), digits=17)


def count_visits_by_location(geolocated: DataFrame) -> DataFrame:
    """Count ``visits`` per city and coordinates, excluding rows without a location."""
    return (
        geolocated.filter(F.isnotnull("city"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("visits"))
    )


def sort_by_city(geolocated: DataFrame) -> DataFrame:
    """Return rows with a location, sorted by city then log order and numbered from 1 in ``place``."""
    matched = geolocated.filter(F.isnotnull("city")).select(
        "file_id", "line_no", *LOCATION_COLUMNS
    )
    numbered = number_rows(
        materialize(matched, "placed"), ["city", "file_id", "line_no"], "place"
    )
    return numbered.select("place", *matched.columns).orderBy("place")


def compute_regional_interest(
    clicks: DataFrame, metadata: DataFrame, ip_index: IpRangeIndex
) -> DataFrame:
    """Compute the read count, read share and ``lift`` per city and news category.

    A read is a distinct (city, device, article) combination. Lift is the category's share within
    the city divided by its share across all cities.
    """
    news_clicks = usable_events(clicks).filter(F.col("feed") == NEWS)
    reads = (
        ip_index.locate(news_clicks, spread_by=["device_id", "newsid", "ts"])
        .filter(is_non_empty(F.col("city")))
        .groupBy("city", *ITEM_KEYS)
        .agg(F.count_distinct("device_id").alias("readers"))
        .join(extract_item_features(metadata, {NEWS: ["category"]}), ITEM_KEYS)
        .groupBy("city", F.col("feature").alias("category"))
        .agg(F.sum("readers").alias("read_count"))
    )
    reads, metrics = materialize_with_metrics(
        reads, "regional-reads", total=F.sum("read_count")
    )
    city_total, category_total = (
        F.sum("read_count").over(Window.partitionBy(name))
        for name in ("city", "category")
    )
    share = F.col("read_count") / city_total
    return reads.withColumns(
        {"read_share": share, "lift": share * metrics["total"] / category_total}
    )
