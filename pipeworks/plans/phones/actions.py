"""Streaming counts, filters, deduplication and sessionization of actions. Each ``start_`` function takes phone events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.aggregates import aggregate_time_windows
from pipeworks.operators.reshape import recode
from pipeworks.operators.views import run_sql
from pipeworks.plans import job
from pipeworks.plans.phones.feeds import actions, is_action
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import VersionedTable
from pipeworks.streaming.aggregates import (
    append_and_count,
    deduplicate_stream,
    maintain_sessions,
)
from pipeworks.streaming.progress import build_progress_report
from pipeworks.streaming.replay import drain, replay
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import append_to_folder, upsert_into
from pipeworks.streaming.sources import stream_table
from pipeworks.streaming.watermarks import restore_event_times, with_watermark

COUNT_WINDOW = "5 minutes"
SLIDING_WINDOW = "10 minutes"
MONITORED_WINDOW = "10 minutes"
DEDUP_WATERMARK_DELAY = "6 hours"
SESSION_GAP = "10 minutes"

OPEN_ACTIONS_SQL = (
    "SELECT phone_id, action, ts FROM phone_actions WHERE action = 'open'"
)


def count_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["window_start", "action"])


def start_action_counts(
    events: DataFrame, output: str, run: RunConfig, *, size: str = COUNT_WINDOW
) -> StreamingQuery:
    """Upsert counts per action and tumbling window. Late rows are never dropped."""
    # observe() blocks pushdown of the timestamp filter into the scan, so progress metrics count every input row.
    observed_df = actions(events).observe("received", F.count("*").alias("actions"))
    counts = aggregate_time_windows(
        observed_df, "ts", size, keys=["action"], n=F.count("*")
    )
    return upsert_into(counts, count_table(events.sparkSession, output), run)


def with_sliding_counts(tumbling_df: DataFrame) -> DataFrame:
    """Union five-minute tumbling window counts with the ten-minute sliding window counts derived from them."""
    sliding_df = aggregate_time_windows(
        tumbling_df,
        "window_start",
        SLIDING_WINDOW,
        slide=COUNT_WINDOW,
        keys=["action"],
        n=F.sum("n"),
    )
    return tumbling_df.select(F.lit("tumbling").alias("window_kind"), "*").unionByName(
        sliding_df.withColumn("window_kind", F.lit("sliding"))
    )


def start_deduplication(
    events: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Deduplicate actions by phone and timestamp into ``<output>/actions`` and count them in ``<output>/counts``.

    State is retained for six hours of event time. Older rows are dropped because they can no longer be deduplicated.
    """
    deduplicated_df = deduplicate_stream(
        with_watermark(
            actions(events).dropna(subset="ts"), "ts", DEDUP_WATERMARK_DELAY
        ),
        ["phone_id", "ts"],
    )
    actions_table, counts_table = (
        VersionedTable(events.sparkSession, f"{output}/{name}")
        for name in ("actions", "counts")
    )
    return append_and_count(
        restore_event_times(deduplicated_df, "ts"),
        actions_table,
        counts_table,
        ["action"],
        run,
    )


def start_sessions(events: DataFrame, output: str, run: RunConfig) -> StreamingQuery:
    """Sessionize each phone's actions with a ten-minute inactivity gap."""
    valid_df = actions(events).dropna(subset=["phone_id", "ts"])
    table = VersionedTable(events.sparkSession, output)
    return maintain_sessions(
        valid_df, table, ["phone_id"], "ts", SESSION_GAP, run, n_actions=F.count("*")
    )


def start_action_query(
    events: DataFrame, output: str, run: RunConfig, *, statement: str = OPEN_ACTIONS_SQL
) -> StreamingQuery:
    """Run a SQL statement against the streaming view ``phone_actions`` and append the result to ``output``."""
    return append_to_folder(
        run_sql(statement, phone_actions=actions(events)), output, run
    )


@job
def phone_action_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available actions and return their tumbling and sliding window counts."""
    output = drain(start_action_counts, stream_table(spark, data_dir, "phone_events"))
    return with_sliding_counts(count_table(spark, output).read())


@job
def phone_action_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay actions in micro-batches and return them with duplicates and late rows removed."""
    result = replay(
        start_deduplication, _read_actions(spark, data_dir), F.col("batch_no")
    )
    return (
        VersionedTable(spark, f"{result.output}/actions")
        .read()
        .select("phone_id", "ts", "action")
    )


@job
def phone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all actions and return each phone's sessions with their action counts."""
    return VersionedTable(
        spark, drain(start_sessions, stream_table(spark, data_dir, "phone_events"))
    ).read()


@job
def phone_open_actions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the action stream with SQL and return the ``open`` actions written to the sink."""
    return spark.read.parquet(
        drain(start_action_query, stream_table(spark, data_dir, "phone_events"))
    )


@job
def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay actions through a windowed count and return the progress metrics for each micro-batch."""
    start = partial(start_action_counts, size=MONITORED_WINDOW)
    _, query, progress = replay(
        start, _read_actions(spark, data_dir), F.col("batch_no")
    )
    report = recode(
        build_progress_report(spark, query, progress.values()),
        "batch_id",
        dict(enumerate(progress)),
        "batch_no",
    )
    metric_cols = (
        "input_rows",
        "updated_rows",
        "state_rows",
        "input_rate",
        "processing_rate",
        "falling_behind",
    )
    return report.select(F.col("batch_no").cast("int"), *metric_cols)


def _read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_events").filter(is_action())
