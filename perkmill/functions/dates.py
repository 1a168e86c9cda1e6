"""Date helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def make_utc_timestamp(day: Column, hour: int = 0) -> Column:
    """Build a timestamp from a UTC date and hour."""
    midnight_seconds = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight_seconds + hour * SECONDS_PER_HOUR)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(day, "week")


def format_iso_date(day: Column | str) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return F.date_format(day, "yyyy-MM-dd")


def upload_lag_days() -> Column:
    """Return the days from activity date to upload; negative for future-dated activities."""
    return F.datediff(utc_day("uploaded_at"), "activity_date")
