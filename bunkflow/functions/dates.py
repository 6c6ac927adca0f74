"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    year,
)


def is_active_at(now: datetime) -> Column:
    """Check whether `start_date <= now <= end_date`, treating both dates as midnight.

    A period that ends today is inactive after 00:00. The predicate compares plain dates so that it is pushed down to
    the scan.
    """
    today = now.date()
    min_end_date = today if now.time() == time.min else today + timedelta(days=1)
    return (col("start_date") <= today) & (col("end_date") >= min_end_date)


def has_nights() -> Column:
    """Check whether a row spans at least one night, from `start_date` (inclusive) to `end_date` (exclusive)."""
    return col("end_date") > col("start_date")


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def from_date_key(key: str) -> Column:
    """Convert a yyyyMMdd key produced by `date_key` back to a date."""
    return make_date(
        (col(key) / 10_000).cast("int"),
        (col(key) / 100).cast("int") % 100,
        col(key) % 100,
    )


def day_number(day: date) -> int:
    """Return days since 1970-01-01. Unlike a date literal, this is passed to Spark unchanged even for extreme dates."""
    return (day - date(1970, 1, 1)).days


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal; a plain `lit` would apply a time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour; `date_trunc` would convert it using the session time zone."""
    return col(timestamp).cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )
