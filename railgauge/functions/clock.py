"""Time bucketing, calendar helpers and strict parsers for the feeds' timestamp formats."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Station boards are polled every ten minutes.
POLL_INTERVAL = 10 * MINUTE

# Post and rain gauge timestamps are this many hours ahead of train timestamps.
TRAIN_CLOCK_OFFSET_HOURS = 1

# Feed timestamp formats: regexes for strict validation and datetime patterns for parsing.
_READING_TIME_REGEX = r"(?i)\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AP]M\z"
_READING_TIME_FORMAT = "d/M/yyyy h:mm:ss a"
_STATUS_TIME_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_STATUS_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_TIME_OF_DAY_REGEX = r"\A([01]\d|2[0-3]):[0-5]\d\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp or date to microseconds since the Unix epoch."""
    return F.unix_micros(as_column(time).cast("timestamp"))


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Floor a timestamp to ``interval`` using integer rather than calendar arithmetic."""
    micros = epoch_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(interval))))


def hour_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_time(time, HOUR)


def shift_hours(time: ColumnOrName, hours: int = TRAIN_CLOCK_OFFSET_HOURS) -> Column:
    """Add ``hours`` to a timestamp. The default aligns train times with post and gauge times."""
    return F.timestamp_micros(epoch_micros(time) + to_microseconds(hours * HOUR))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to a later ``end``, rounded down."""
    return F.call_function(
        "div", epoch_micros(end) - epoch_micros(start), F.lit(1_000_000)
    )


def hour_parts(time: ColumnOrName) -> Column:
    """Return a (year, month, day, hour) struct, the grouping key used by document stores."""
    return F.struct(
        F.year(time).alias("year"),
        F.month(time).alias("month"),
        F.dayofmonth(time).alias("day"),
        F.hour(time).alias("hour"),
    )


def hour_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, hour: ColumnOrName
) -> Column:
    """Build the start-of-hour timestamp from the fields returned by `hour_parts`."""
    return F.make_timestamp(year, month, day, hour, F.lit(0), F.lit(0))


def weekday_name(time: ColumnOrName) -> Column:
    """Return the full English weekday name, e.g. Monday."""
    return F.date_format(time, "EEEE")


def day_and_weekday(time: ColumnOrName) -> list[Column]:
    """Return the leading columns of a daily report: ``data`` (date) and ``giorno`` (weekday)."""
    return [F.to_date(time).alias("data"), weekday_name(time).alias("giorno")]


def day_type(time: ColumnOrName) -> Column:
    """Return the timetable day type: ``weekday``, ``saturday`` or ``sunday``."""
    weekday = F.weekday(time)
    return (
        F.when(weekday == 5, "saturday")
        .when(weekday == 6, "sunday")
        .otherwise("weekday")
    )


def parse_reading_time(text: ColumnOrName) -> Column:
    """A real day-first time like ``31/01/2024 08:05:00 PM``, padded or not; else null."""
    return _parse_timestamp_strict(text, _READING_TIME_REGEX, _READING_TIME_FORMAT)


def parse_status_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``2024-01-31T08:05:00Z``, or return null if invalid."""
    return _parse_timestamp_strict(text, _STATUS_TIME_REGEX, _STATUS_TIME_FORMAT)


def minute_of_day(text: ColumnOrName) -> Column:
    """Convert ``HH:mm`` (``00:00`` to ``23:59``) to minutes since midnight, or null if invalid."""
    text = as_column(text)
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return F.when(text.rlike(_TIME_OF_DAY_REGEX), minutes)


def _parse_timestamp_strict(text: ColumnOrName, regex: str, time_format: str) -> Column:
    return F.when(
        as_column(text).rlike(regex), F.try_to_timestamp(text, F.lit(time_format))
    )
