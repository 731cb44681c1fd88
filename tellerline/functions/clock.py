"""Date and time helpers.

The bank's timestamps are timezone-naive. Spark's `date_trunc`, `unix_micros` and `lit(datetime)` apply a time zone
conversion that shifts such values around daylight saving transitions; the expressions here avoid that conversion.
"""

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    to_date,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`, which may be a date or a datetime."""
    return datetime.combine(day, time.min)


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def timestamp_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between `start` and `end`, inclusive."""
    return col(column).between(timestamp_literal(start), timestamp_literal(end))


def in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within an inclusive date range, in a form that allows predicate pushdown."""
    return in_time_range(
        column, start_of_day(start_date), datetime.combine(end_date, time.max)
    )


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def epoch_micros(moment: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return ((moment - timestamp_literal(EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "long"
    )


def date_key(day: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def quarter_hour_of_day(moment: Column | str) -> Column:
    """Return the index of the 15-minute interval within the day, from 0 to 95."""
    return hour(moment) * 4 + floor(minute(moment) / 15).cast("int")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def calendar_years_since(day: Column | str, as_of: date) -> Column:
    """The number of New Year's Days passed since `day`, which is how the bank counts age and tenure."""
    return as_of.year - F.year(day)
