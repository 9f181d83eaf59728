"""Watermarks that support event times at or before the Unix epoch.

Spark's initial watermark is 1970-01-01, so even the first batch would drop rows from a device whose clock was never
set. Event times are therefore shifted forward before stateful operators and shifted back afterwards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole number of weeks keeps windows aligned. The offset is large enough to shift year 1 past 1970.
_EVENT_TIME_OFFSET_MICROS = timedelta(weeks=104_000) // timedelta(microseconds=1)


def with_watermark(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Shift ``time_col`` and apply ``withWatermark``. Call ``restore_event_times`` on derived timestamps before use."""
    return df.withColumn(
        time_col, _shift_timestamp(time_col, _EVENT_TIME_OFFSET_MICROS)
    ).withWatermark(time_col, delay)


def restore_event_times(df: DataFrame, *time_cols: str) -> DataFrame:
    return df.withColumns(
        {
            time_col: _shift_timestamp(time_col, -_EVENT_TIME_OFFSET_MICROS)
            for time_col in time_cols
        }
    )


def _shift_timestamp(time_col: str, offset_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time_col) + offset_micros)
