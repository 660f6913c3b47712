"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tripline.config import DAY

SECOND = timedelta(seconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def instant(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def processing_time(now: datetime | None) -> Column:
    """Return the processing timestamp for job output: the current time, or ``now`` for a reproducible run."""
    return current_timestamp() if now is None else instant(now)


def _floor_div(micros: Column, unit: timedelta) -> Column:
    """Floor-divide ``micros`` by ``unit``, using integer arithmetic to avoid floating-point rounding."""
    unit_micros = lit(to_micros(unit))
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def window_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing ``timestamp``."""
    return _floor_div(unix_micros(timestamp), width)


def window_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the inclusive start of the tumbling window containing ``timestamp``."""
    return timestamp_micros(window_number(timestamp, width) * to_micros(width))


def window_end(timestamp: Column | str, width: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing ``timestamp``."""
    return timestamp_micros((window_number(timestamp, width) + 1) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(window_number(timestamp, DAY).cast("int"))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``offset``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def last_instant(end: Column | str) -> Column:
    """Return the last timestamp in a window, one microsecond before its exclusive ``end``."""
    return shift_time(end, timedelta(microseconds=-1))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` in whole ``unit``s, rounded down."""
    return _floor_div(unix_micros(end) - unix_micros(start), unit)
