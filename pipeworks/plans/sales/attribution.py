"""Attribute clicks to preceding impressions with a stream-stream join."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.joins import TimeBand
from pipeworks.operators.skew import HotKeys, find_hot_keys
from pipeworks.plans import job
from pipeworks.sources.tables import read_table
from pipeworks.streaming.joins import EventTimeStream, join_streams
from pipeworks.streaming.replay import replay, assign_batches_by_time
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import append_to_folder

WATERMARK_DELAYS = {"view": "2 hours", "click": "3 hours"}
ATTRIBUTION_WINDOW = TimeBand("view_ts", "click_ts", latest=timedelta(hours=1))


def start_attribution(
    events: DataFrame, output: str, run: RunConfig, *, backlog: DataFrame
) -> StreamingQuery:
    """Join each impression to the same user's clicks within the next hour and append the matches.

    Hot keys are detected from the stored events in ``backlog``.
    """

    def find_hot_user_keys() -> HotKeys:
        return find_hot_keys(
            ["user_id"],
            _select_events_by_type(backlog, "view"),
            _select_events_by_type(backlog, "click"),
        )

    streams = (
        EventTimeStream(
            _select_events_by_type(events, event_type), f"{event_type}_ts", delay
        )
        for event_type, delay in WATERMARK_DELAYS.items()
    )
    return append_to_folder(
        join_streams(
            *streams, ["user_id"], run, find_hot_user_keys, ATTRIBUTION_WINDOW
        ),
        output,
        run,
    )


@job
def view_click_stream_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clickstream in event-time order and return the matched impressions and clicks."""
    events = _filter_valid_events(read_table(spark, data_dir, "events"))
    result = replay(
        partial(start_attribution, backlog=events),
        events,
        assign_batches_by_time(events, "ts"),
    )
    return spark.read.parquet(result.output)


def _select_events_by_type(events: DataFrame, event_type: str) -> DataFrame:
    filtered_df = _filter_valid_events(events).filter(F.col("event_type") == event_type)
    return filtered_df.select(
        "user_id",
        F.col("event_id").alias(f"{event_type}_id"),
        F.col("ts").alias(f"{event_type}_ts"),
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    views_and_clicks = events.select("event_id", "ts", "user_id", "event_type").filter(
        F.col("event_type").isin(*WATERMARK_DELAYS)
    )
    return views_and_clicks.dropna(subset=["user_id", "ts"])
