"""Wall-clock arithmetic and strict timestamp parsing that are independent of the session time zone.

Spark's `date_trunc`, `timestampdiff` and `unix_timestamp`, and Python `datetime` literals, all convert through
the session time zone, which shifts timestamps that fall in a DST gap. Interval arithmetic does not.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, hour, lit, pmod, when

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MINUTES_PER_DAY = DAY // MINUTE

# Midnight on a Monday before any real timestamp, so that buckets align with hours, days and weeks.
_ORIGIN = datetime(1, 1, 1)


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a wall clock without a zone, got {dt.isoformat()}")
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of a date as a `timestamp_ntz`."""
    return day.cast("timestamp_ntz")


def format_shard_month(dt: date) -> str:
    """Format a date or datetime as a `shard_month` value (`yyyy-MM`)."""
    return f"{dt.year:04d}-{dt.month:02d}"


def interval_since_origin(ts: Column) -> Column:
    """Convert `ts` to an interval since `_ORIGIN`, which Spark adds and compares using integer arithmetic."""
    return ts - timestamp_ntz_lit(_ORIGIN)


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket that contains `ts`. `width` must be a whole number of seconds."""
    return floor(interval_since_origin(ts).cast("long") / (width // SECOND))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_ntz_lit(_ORIGIN) + lit(width) * bucket


def floor_time(ts: Column, width: timedelta) -> Column:
    """Round `ts` down to a multiple of `width`."""
    return time_bucket_start(time_bucket(ts, width), width)


def minute_of_day(ts: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + F.minute(ts)


def circular_minute_diff(reference_minute: Column, minute: Column) -> Column:
    """Return the shortest signed difference `minute - reference_minute`, wrapping around midnight."""
    half_day = MINUTES_PER_DAY // 2
    return pmod(minute - reference_minute + half_day, lit(MINUTES_PER_DAY)) - half_day


def floor_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    truncated = interval.cast("long")
    return truncated - (interval < truncated.cast("interval second")).cast("long")


def fractional_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(18, 6)")


def in_date_range(
    day: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether `day` is non-null and within an inclusive date range. Pass None to omit either bound."""
    condition = day.isNotNull()
    if start_date is not None:
        condition &= day >= lit(start_date.isoformat()).cast("date")
    if end_date is not None:
        condition &= day <= lit(end_date.isoformat()).cast("date")
    return condition


def in_time_range(ts: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether `ts` is non-null and within `[start, end)`. Pass None to omit either bound."""
    condition = ts.isNotNull()
    if start is not None:
        condition &= ts >= timestamp_ntz_lit(start)
    if end is not None:
        condition &= ts < timestamp_ntz_lit(end)
    return condition


def timestamp_in_date_range(
    ts: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether `ts` falls within an inclusive date range, using a predicate that supports pushdown."""
    start = start_date and datetime.fromordinal(start_date.toordinal())
    end = end_date and datetime.fromordinal(end_date.toordinal() + 1)
    return in_time_range(ts, start, end)


def parse_timestamp_ntz(text: Column, separator: str) -> Column:
    """Strictly parse `yyyy-MM-dd<separator>HH:mm:ss[.digits]`, truncating to microseconds. Other input returns null.

    The cast rejects invalid dates, but on its own it would accept time zones, whitespace and date-only strings.
    """
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d+)?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
