"""Conversions between epoch milliseconds, timestamps and strings, always in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import matches_fully

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def to_millis(dt: datetime | None = None) -> int:
    """Convert ``dt`` (default: now) to epoch milliseconds, treating naive datetimes as UTC."""
    dt = dt or datetime.now(UTC)
    return round(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp() * 1000)


def days_before(millis: int, days: int) -> int:
    """Subtract ``days`` 24-hour periods from ``millis``."""
    return millis - days * DAY_MS


def format_partition_day(millis: int) -> str:
    """Format epoch milliseconds as a yyyyMMdd partition day."""
    return f"{datetime.fromtimestamp(millis // 1000, UTC):%Y%m%d}"


def day_start_millis(pday: str) -> int:
    """Return the start of a yyyyMMdd partition day in epoch milliseconds."""
    return to_millis(datetime.strptime(pday, "%Y%m%d"))


def previous_partition_day(millis: int) -> str:
    """Return the day before ``millis``, formatted by :func:`format_partition_day`."""
    return format_partition_day(days_before(millis, 1))


def is_epoch_millis(text: Column) -> Column:
    """Return whether a device timestamp is 1 to 13 ASCII digits (e.g. not "null" or "1.5E12")."""
    return text.isNotNull() & matches_fully(text, "[0-9]{1,13}")


def from_epoch_millis(text: Column) -> Column:
    """Parse a device's epoch-millisecond string as a timestamp, or null if invalid."""
    return F.timestamp_millis(F.when(is_epoch_millis(text), text.try_cast("bigint")))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC, truncated to seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def format_utc(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyy-MM-dd HH:mm:ss in UTC, dropping fractional seconds."""
    return to_utc_timestamp_ntz(timestamp).cast("string")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a UTC timestamp, or null if invalid. ``pattern`` must have no time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))


def parse_compact_time(text: Column, digits: int = 14) -> Column:
    """Parse the yyyyMMddHHmmss prefix of exactly ``digits`` digits, or null if invalid."""
    timestamp = parse_utc(F.substring(text, 1, 14), "yyyyMMddHHmmss")
    return F.when(matches_fully(text, f"[0-9]{{{digits}}}"), timestamp)
