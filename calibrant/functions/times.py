"""Date and duration expressions. Timestamps are ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from calibrant.functions.text import matches_format

SECONDS_PER_HOUR = 3600.0
SECONDS_PER_DAY = 86400.0
DAY_MONTH_YEAR_PATTERN = r" *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def instant(moment: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive ``moment`` is assumed to be UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def in_utc(zoned: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(zoned), instant(datetime(1970, 1, 1))
    )


def truncate_to_seconds(time: Column) -> Column:
    """Drop fractional seconds. Avoids ``date_trunc``, which converts through the session time zone."""
    parts = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    return F.make_timestamp_ntz(*(part(time) for part in parts))


def format_seconds(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return truncate_to_seconds(time).cast("string")


def calendar_date(time: Column) -> Column:
    return time.cast("date")


def month_start(time: Column) -> Column:
    return F.trunc(calendar_date(time), "month")


def parse_day_first(text: Column) -> Column:
    """Parse a day/month/year string, returning null for invalid dates.

    Reorders to ISO format and casts, because Spark's pattern parser raises an error, even in its ``try_``
    form, on dates that exist only in the Julian calendar.
    """
    iso = F.regexp_replace(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(matches_format(text, DAY_MONTH_YEAR_PATTERN), iso.try_cast("date"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, truncating both to whole seconds first. May be negative."""
    origin = instant(datetime.min)
    return (end - origin).cast("long") - (start - origin).cast("long")


def elapsed_hours(start: Column, end: Column) -> Column:
    return elapsed_seconds(start, end) / SECONDS_PER_HOUR


def elapsed_days(start: Column, end: Column) -> Column:
    return elapsed_seconds(start, end) / SECONDS_PER_DAY
