"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Spark's `timestamp_diff` and `date_trunc` convert through the session time zone, shifting timestamps
that fall in a daylight saving time (DST) gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)
_FIRST_SECOND = (datetime(1, 1, 1) - _EPOCH).total_seconds()
_LAST_SECOND = (datetime(9999, 12, 31, 23, 59, 59) - _EPOCH).total_seconds()


def timestamp_from_day_offset(day: Column, seconds: Column) -> Column:
    """Return midnight on `day` plus whole `seconds`, or null outside the years 1 to 9999."""
    epoch_seconds = F.unix_date(day) * float(SECONDS_PER_DAY) + seconds
    moment = day.cast("timestamp_ntz") + seconds.try_cast("interval second")
    return F.when(epoch_seconds.between(_FIRST_SECOND, _LAST_SECOND), moment)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("bigint")


def roll_past_midnight(start: Column, end: Column) -> Column:
    """Add one day to `end` if it is before `start`, assuming the interval crosses midnight."""
    return F.when(end < start, end + F.expr("INTERVAL 1 DAY")).otherwise(end)


def epoch_hour(moment: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(moment.cast("date")).cast("bigint") * 24 + F.hour(moment)


def epoch_second(moment: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return (epoch_hour(moment) * 60 + F.minute(moment)) * 60 + F.second(moment)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(day) + 1
