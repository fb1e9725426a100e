"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    when,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_JULIAN_DAY_OF_EPOCH = 2_440_588
# Epoch seconds at the start of the years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def _periods_since_epoch(instant: Column, period_seconds: int) -> Column:
    """Count periods since the epoch using integer floor division."""
    epoch_micros = unix_micros(instant)
    period_micros = lit(period_seconds * 1_000_000)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(instant: Column) -> Column:
    return date_from_unix_date(
        _periods_since_epoch(instant, _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        _periods_since_epoch(instant, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a literal, to allow predicate pushdown."""
    return lit(datetime.combine(day, time(), UTC))


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds fall in the years 1 to 9999."""
    return epoch_ms.between(_FIRST_SECOND * 1000, _END_SECOND * 1000 - 1)


def event_time(epoch_ms: Column, keep_milliseconds: bool = False) -> Column:
    """Convert a device's epoch milliseconds to a timestamp, or null if out of range.

    Truncates toward zero to whole seconds unless `keep_milliseconds` is set.
    """
    event_ms = epoch_ms if keep_milliseconds else epoch_ms - epoch_ms % 1000
    return when(is_valid_epoch_ms(epoch_ms), timestamp_millis(event_ms))


def julian_to_timestamp(julian_day: Column, second_of_day: Column) -> Column:
    """Return UTC midnight of a Julian day plus `second_of_day`, or null outside years 1 to 9999."""
    epoch_seconds = (
        julian_day.cast("long") - _JULIAN_DAY_OF_EPOCH
    ) * _SECONDS_PER_DAY + second_of_day
    return when(
        epoch_seconds.between(_FIRST_SECOND, _END_SECOND - 1),
        timestamp_seconds(epoch_seconds),
    )
