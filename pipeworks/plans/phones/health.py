"""Stream-stream, stream-static and batch joins of phone actions with health reports."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.joins import TimeBand, interval_join
from pipeworks.operators.skew import HotKeys, find_hot_keys
from pipeworks.plans import job
from pipeworks.plans.phones.feeds import actions, select_health_reports
from pipeworks.sources.tables import read_table
from pipeworks.streaming.joins import (
    EventTimeStream,
    join_stream_to_table,
    join_streams,
)
from pipeworks.streaming.replay import drain, replay
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import append_to_folder
from pipeworks.streaming.sources import stream_table

WATERMARK_DELAY = "1 hour"
HEALTH_JOIN_RANGE = TimeBand("action_ts", "health_ts", latest=timedelta(minutes=15))


def start_pairing(
    events: DataFrame, output: str, run: RunConfig, *, backlog: DataFrame
) -> StreamingQuery:
    """Join the action and health streams by phone and append the matches. Hot keys are detected from ``backlog``."""
    valid_df = events.dropna(subset=["phone_id", "ts"])
    left = EventTimeStream(actions(valid_df, "action_ts"), "action_ts", WATERMARK_DELAY)
    right = EventTimeStream(
        select_health_reports(valid_df, "health_ts"), "health_ts", WATERMARK_DELAY
    )
    return append_to_folder(
        join_streams(
            left, right, ["phone_id"], run, partial(_find_hot_phone_keys, backlog)
        ),
        output,
        run,
    )


def start_enrichment(
    events: DataFrame,
    output: str,
    run: RunConfig,
    *,
    stored: DataFrame,
    matched_only: bool = False,
) -> StreamingQuery:
    """Enrich the action stream with ``stored`` health reports using a left join, or an inner join if ``matched_only``."""
    enriched_df = join_stream_to_table(
        actions(events, "action_ts"),
        select_health_reports(stored, "health_ts").withColumn("matched", F.lit(True)),
        ["phone_id"],
        "inner" if matched_only else "left",
        partial(_find_hot_phone_keys, stored),
    )
    return append_to_folder(enriched_df.fillna({"matched": False}), output, run)


@job
def phone_health_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds in micro-batches and return the joined actions and health reports, excluding late rows."""
    events = read_table(spark, data_dir, "phone_events")
    return spark.read.parquet(
        replay(partial(start_pairing, backlog=events), events, F.col("batch_no")).output
    )


@job
def phone_health_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the action stream to the static health reports and return the enriched actions."""
    start = partial(
        start_enrichment, stored=read_table(spark, data_dir, "phone_events")
    )
    return spark.read.parquet(
        drain(start, stream_table(spark, data_dir, "phone_events"))
    )


@job
def phone_health_after_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each stored action to the same phone's health reports from the next 15 minutes."""
    events = read_table(spark, data_dir, "phone_events")
    join_inputs = actions(events, "action_ts"), select_health_reports(
        events, "health_ts"
    )
    return interval_join(*join_inputs, ["phone_id"], HEALTH_JOIN_RANGE, "left")


def _find_hot_phone_keys(stored: DataFrame) -> HotKeys:
    return find_hot_keys(["phone_id"], actions(stored), select_health_reports(stored))
