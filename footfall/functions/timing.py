"""Time helpers: epoch-aligned windows and the clock sanity bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import config

MICROS = 1_000_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, period_s: int = config.PERIOD_S) -> Column:
    """Start of the epoch-aligned window ``[start, start + period)`` holding ``ts``.

    Integer microsecond arithmetic with ``pmod`` keeps it exact for any
    instant, including the small values of clockless sensors.
    """
    us = F.unix_micros(col_of(ts))
    step = F.lit(int(period_s * MICROS))
    return F.timestamp_micros(us - F.pmod(us, step))


def plus_seconds(ts, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(int(seconds * MICROS)))


def seconds_between_exact(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(float(MICROS))


def has_clock(ts) -> Column:
    """True for rows stamped by a sensor with a set clock."""
    return col_of(ts) >= F.timestamp_micros(F.lit(config.CLOCK_EPOCH_S * MICROS))


def utc_day(ts) -> Column:
    """UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86_400)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day of ``ts``, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(col_of(ts)) / F.lit(3_600)), F.lit(24)).cast("int")
