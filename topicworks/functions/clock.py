"""UTC time arithmetic that gives the same result in every session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# Allowed lateness: how far a record may lag behind the job's clock and still be processed.
GRACE_PERIOD = timedelta(hours=24)


def duration_to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and time windows."""
    return f"{duration_to_millis(duration)} milliseconds"


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {format_interval(duration)}")


def timestamp_literal(epoch_millis: int | None) -> Column:
    """Convert epoch milliseconds to a timestamp literal."""
    return F.timestamp_millis(F.lit(epoch_millis).cast("bigint"))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return F.floor(F.unix_millis(timestamp) / duration_to_millis(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    return F.timestamp_millis(
        period_index(timestamp, period) * duration_to_millis(period)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to milliseconds, the precision of record timestamps."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to a timestamp."""
    fields = [
        part(timestamp_ntz) for part in (F.year, F.month, F.day, F.hour, F.minute)
    ]
    return F.make_timestamp(
        *fields, F.extract(F.lit("SECOND"), timestamp_ntz), F.lit("UTC")
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
