"""Epoch-based date and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipeworks.functions.numbers import floor_quotient

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKEND = ("Sat", "Sun")


def epoch_seconds(instant: Column) -> Column:
    """Return whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(instant)


def floor_time(instant: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(
        floor_quotient(epoch_seconds(instant), seconds) * seconds
    )


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        floor_quotient(epoch_seconds(instant), SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the first day of the week. Weeks are aligned to 1970-01-01, like time windows, so they start on Thursday."""
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(7)))


def to_local_timestamp(instant: Column, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``timestamp_ntz`` with second precision."""
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)
