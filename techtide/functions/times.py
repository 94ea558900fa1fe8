"""Date and time expressions. All use UTC, regardless of the session time zone."""

import string
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    length,
    lit,
    pmod,
    substr,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
    when,
)

from techtide.functions.columns import ColumnOrName
from techtide.settings import DAY, HOUR

_DATE = r"\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_WITH_ZONE = rf"\A\s*{_DATE}[T ]\d\d:\d\d{_SECONDS}(?:Z|[+-]\d\d(?::?\d\d)?)\s*\z"
_WITHOUT_ZONE = rf"\A{_DATE}(?:[T ]\d\d:\d\d(?:{_SECONDS})?)?\z"
_MIDNIGHT_TEMPLATE = "yyyy-mm-ddT00:00:00"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def parse_time(col_name: str) -> Column:
    """Parse an ISO-8601 string column as a timestamp, returning null for invalid values.

    Surrounding whitespace is ignored, the zone defaults to UTC and the time to midnight. A plain
    cast would also accept special values such as "now" and default to the session time zone.
    """
    trimmed = btrim(col_name, lit(string.whitespace))
    time_suffix = substr(lit(_MIDNIGHT_TEMPLATE), length(trimmed) + 1)
    return (
        when(col(col_name).rlike(_WITH_ZONE), col(col_name))
        .when(trimmed.rlike(_WITHOUT_ZONE), concat(trimmed, time_suffix, lit("Z")))
        .try_cast("timestamp")
    )


def _floor_micros(timestamp: ColumnOrName, period: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(period)))


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period, such as the minute."""
    return timestamp_micros(_floor_micros(timestamp, period))


def period_number(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down."""
    return call_function(
        "div", _floor_micros(timestamp, period), lit(to_micros(period))
    )


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in the given ``unit``, without rounding."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def _format_utc_time(timestamp: ColumnOrName) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def format_iso_time(timestamp: ColumnOrName) -> Column:
    """Format as ISO-8601, parseable by :func:`parse_time`: ``2026-03-01T09:05:00.25+00:00``."""
    return concat(translate(_format_utc_time(timestamp), " ", "T"), lit("+00:00"))


def format_display_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for display, truncated to seconds: ``2026-03-01 09:05:00 UTC``."""
    return concat(substring_index(_format_utc_time(timestamp), ".", 1), lit(" UTC"))
