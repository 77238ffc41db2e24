"""Date and timestamp arithmetic in UTC.

Spark's built-in casts between dates and timestamps use the session time zone. These helpers use
epoch offsets instead, so results do not depend on that setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.settings import ALL_DATES, DateRange

SECONDS_PER_DAY = 86_400


def utc_date(ts_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(ts_col: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(ts_col))


def utc_month(ts_col: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts_col), "month")


def utc_minute(ts_col: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / 60) * 60)


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def format_utc_date(ts_col: Column | str) -> Column:
    """Format a timestamp's UTC date as yyyy-MM-dd."""
    return utc_date(ts_col).cast("string")


def add_seconds(ts_col: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of clock changes such as DST."""
    return F.timestamp_micros(
        F.unix_micros(ts_col) + F.lit(seconds).cast("long") * 1_000_000
    )


def add_utc_days(ts_col: Column | str, days: Column | int) -> Column:
    """Add 24-hour days to a timestamp."""
    return add_seconds(ts_col, F.lit(days).cast("long") * SECONDS_PER_DAY)


def add_utc_months(ts_col: Column | str, months: Column | int) -> Column:
    """Add calendar months to a timestamp, preserving the UTC time of day and clamping the day to month end."""
    date_col = utc_date(ts_col)
    return add_utc_days(ts_col, F.datediff(F.add_months(date_col, months), date_col))


def in_date_range(ts_col: str, date_range: DateRange) -> Column:
    """Check whether a timestamp is in a date range. The bounds are constants, which allows predicate pushdown."""
    if date_range == ALL_DATES:
        return F.lit(True)
    start, end = (
        utc_midnight(F.lit(day.isoformat()).cast("date"))
        for day in (date_range.start, date_range.end)
    )
    return (F.col(ts_col) >= start) & (F.col(ts_col) < end)


def local_date(ts_col: Column | str, time_zone: Column) -> Column:
    """Return the local date of a timestamp in `time_zone`."""
    return utc_date(F.from_utc_timestamp(ts_col, time_zone))


def local_midnight(date_col: Column | str, time_zone: Column) -> Column:
    """Return a date's start-of-day timestamp in `time_zone`, even when a DST transition skips midnight."""
    return F.to_utc_timestamp(utc_midnight(date_col), time_zone)
