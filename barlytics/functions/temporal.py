"""Market time conversion and date parsing, independent of the Spark session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    next_day,
    regexp_replace,
    substring_index,
    timestamp_micros,
    trim,
    weekday,
    when,
    window,
)

from barlytics.functions.numeric import as_column, floor_div

SECONDS_PER_DAY = 86_400

# The market is on UTC+8 all year, with no daylight saving time.
MARKET_OFFSET_HOURS = 8

# Trades at or after this local hour belong to the night session.
NIGHT_SESSION_HOUR = 18

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# ISO dates are yyyy-MM-dd; export dates may also be yyyy/MM/dd or yyyyMMdd. Year 0 is invalid.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EXPORT_DATE = r"\A([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"


def utc_from_nanos(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a UTC ``TIMESTAMP_NTZ``, floored to the microsecond."""
    return utc_from_micros(floor_div(nanos, 1000))


def utc_from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def epoch_micros(utc: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to integer epoch microseconds."""
    return call_function("div", as_column(utc) - expr(_EPOCH), expr(_MICROSECOND))


def event_time(utc: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the only type that watermarks support."""
    return timestamp_micros(epoch_micros(utc))


def market_time(utc: Column | str, offset_hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the market's local time."""
    return as_column(utc) + seconds(offset_hours * 3600)


def market_date(utc: Column | str) -> Column:
    """Return the market's local calendar date for a UTC ``TIMESTAMP_NTZ``."""
    return market_time(utc).cast("date")


def trading_date(utc: Column | str) -> Column:
    """Return the trading date of a timestamp. A night session belongs to the next weekday."""
    shifted_date = market_time(utc, MARKET_OFFSET_HOURS + 24 - NIGHT_SESSION_HOUR).cast(
        "date"
    )
    return when(weekday(shifted_date) < 5, shifted_date).otherwise(
        next_day(shifted_date, "Mon")
    )


def seconds(num_seconds: Column | int) -> Column:
    """Return an interval of ``num_seconds`` whole seconds."""
    return expr("INTERVAL 1 SECOND") * num_seconds


def window_start(timestamp: Column | str, length_seconds: int) -> Column:
    """Return the start of the tumbling window of ``length_seconds`` that contains ``timestamp``.

    This uses ``F.window``, so Spark allows only one per projection and drops rows with a null
    timestamp.
    """
    check_interval_length(length_seconds)
    return window(timestamp, f"{length_seconds} seconds").start


def check_interval_length(length_seconds: int) -> None:
    """Raise ``ValueError`` unless ``length_seconds`` is positive and divides a day evenly."""
    if length_seconds < 1 or SECONDS_PER_DAY % length_seconds:
        raise ValueError(
            f"a day cannot be cut into intervals of {length_seconds} seconds"
        )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_export_date(text: Column | str) -> Column:
    """Parse the leading date field of a legacy export row, returning null if it is invalid.

    Surrounding spaces and any time component are ignored.
    """
    date_token = substring_index(trim(text), " ", 1)
    return parse_iso_date(regexp_replace(date_token, _EXPORT_DATE, "$1-$3-$4"))


def in_date_range(
    day: Column | str, start: Column | date | None, end: Column | date | None
) -> Column:
    """Return whether ``day`` is in an inclusive range. A None or null bound is open-ended."""
    day = as_column(day)
    start = lit(start).cast("date")
    end = lit(end).cast("date")
    return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))
