"""Time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import as_col

# Exactly yyyy-MM-dd HH:mm:ss with two-digit fields and seconds below 60.
DATETIME_REGEX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def parse_utc_datetime(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null if not a real one.

    Impossible dates such as 30 February and unpadded fields give null.
    """
    c = as_col(text)
    # The shape check fixes every field's position: yyyy-MM-dd HH:mm:ss.
    part = [F.substring(c, pos, size).cast("int")
            for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(c.rlike(DATETIME_REGEX),
                  F.try_make_timestamp(*part, timezone=F.lit("UTC")))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_seconds(as_col(end)) - F.unix_seconds(as_col(start))


def truncated_quotient(value: Column | str, divisor: int) -> Column:
    """Integer division truncated toward zero (-90 div 60 is -1)."""
    v = as_col(value)
    exact_multiple = v - v % F.lit(divisor)
    return (exact_multiple / F.lit(divisor)).cast("long")


def whole_minutes(seconds: Column | str) -> Column:
    return truncated_quotient(seconds, 60)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(as_col(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant."""
    secs = F.unix_seconds(as_col(ts))
    return (F.pmod(secs, F.lit(86_400)) / F.lit(3_600)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(as_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3_600)))
