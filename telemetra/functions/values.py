"""Value and time expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number, NaN or an infinity; the JVM alone would also read "1d" and "0x1p3".
NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Inf)\z"


def sample_value(text) -> Column:
    """Wire text -> double: ``NaN``, ``+Inf`` and ``-Inf`` become those values,
    other unparsable text becomes null."""
    return F.when(_col(text).rlike(NUMBER), _col(text).try_cast("double"))


def epoch_text_to_ts(text) -> Column:
    """Epoch seconds given as text (``1700000000.123``, ``1.7E9``) -> timestamp,
    exact to the millisecond (decimal arithmetic, no binary rounding)."""
    millis = (_col(text).try_cast("decimal(24,3)") * F.lit(1000)).cast("bigint")
    return F.timestamp_millis(millis)


def sample_time(text) -> Column:
    """A sample's wire time (epoch seconds as text) as a timestamp."""
    return epoch_text_to_ts(text)


def epoch_seconds(ts) -> Column:
    """Timestamp -> epoch seconds as a double with millisecond precision."""
    return F.unix_millis(_col(ts)) / F.lit(1000.0)


def memory_percent(total, available) -> Column:
    """``(total - available) / total * 100``, unrounded; null when total is 0
    or either input is null."""
    return F.try_divide(_col(total) - _col(available), _col(total)) * F.lit(100.0)


def counter_delta(cur, prev) -> Column:
    """Increase of a cumulative counter between two readings; a fall means the
    counter restarted from zero, so the new reading is the increase."""
    return F.when(_col(cur) >= _col(prev), _col(cur) - _col(prev)).otherwise(_col(cur))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds (double, microsecond exact)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def utc_instant(micros: int | None) -> dt.datetime | None:
    """Epoch microseconds as an aware time, whatever the machine's own time zone."""
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def utc_day(ts) -> Column:
    return F.to_date(_col(ts))


def utc_hour(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def utc_minute(ts) -> Column:
    return F.date_trunc("minute", _col(ts))
