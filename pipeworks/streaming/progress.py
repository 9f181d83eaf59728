"""Streaming query progress metrics and status as DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pipeworks.sources.records import from_records

PROGRESS_SCHEMA = (
    "batch_id bigint, input_rows bigint, updated_rows bigint, state_rows bigint, state_bytes bigint, late_rows bigint, "
    "input_rate double, processing_rate double, falling_behind boolean, is_active boolean"
)


def build_progress_report(
    spark: SparkSession,
    query: StreamingQuery,
    progress_updates: Iterable[StreamingQueryProgress] | None = None,
) -> DataFrame:
    """Return one row per non-empty micro-batch in ``progress_updates`` (default: ``query.recentProgress``).

    ``input_rate`` is the batch's row count divided by the seconds since the previous batch started. ``falling_behind``
    is true when that exceeds ``processing_rate``. ``is_active`` indicates whether the query is still running.
    """
    records, previous_start = [], None
    for progress in (
        query.recentProgress if progress_updates is None else progress_updates
    ):
        start = datetime.fromisoformat(progress.timestamp)
        elapsed_seconds = (
            (start - previous_start).total_seconds() if previous_start else 0
        )
        input_rate = (
            progress.numInputRows / elapsed_seconds
            if elapsed_seconds > 0
            else _sanitize_rate(progress.inputRowsPerSecond)
        )
        processing_rate = _sanitize_rate(progress.processedRowsPerSecond)
        previous_start = start
        if progress.numInputRows:
            records.append(
                {
                    "batch_id": progress.batchId,
                    "input_rows": progress.numInputRows,
                    "updated_rows": sum(
                        state.numRowsUpdated for state in progress.stateOperators
                    ),
                    "state_rows": sum(
                        state.numRowsTotal for state in progress.stateOperators
                    ),
                    "state_bytes": sum(
                        state.memoryUsedBytes for state in progress.stateOperators
                    ),
                    "late_rows": sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    ),
                    "input_rate": input_rate,
                    "processing_rate": processing_rate,
                    "falling_behind": input_rate > processing_rate,
                    "is_active": query.isActive,
                }
            )
    return from_records(spark, records, PROGRESS_SCHEMA)


def build_status_report(
    spark: SparkSession, queries: Iterable[StreamingQuery]
) -> DataFrame:
    """Return one row per query with its state (``active``, ``stopped`` or ``failed``) and latest status message."""
    records = [
        {
            "name": query.name,
            "id": query.id,
            "state": (
                "active"
                if query.isActive
                else "failed" if query.exception() else "stopped"
            ),
            "message": query.status["message"],
        }
        for query in queries
    ]
    return from_records(
        spark, records, "name string, id string, state string, message string"
    )


def _sanitize_rate(rate: float | None) -> float:
    return rate if rate and math.isfinite(rate) else 0.0
