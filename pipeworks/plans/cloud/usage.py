"""Hourly host usage per service, aggregated from the host start and login streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.times import SECONDS_PER_HOUR, epoch_seconds, floor_time
from pipeworks.operators.joins import interval_join
from pipeworks.operators.sets import labelled_union
from pipeworks.plans import job
from pipeworks.plans.cloud.logins import (
    LOGIN_JOIN_RANGE,
    HOSTS,
    LOGINS,
    decode_hosts,
    decode_logins,
)
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.storage import staged
from pipeworks.streaming.replay import replay
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import commit_batches, is_committed

WATERMARK_DELAY = timedelta(minutes=30)

# Max event time (epoch seconds) for a topic with no events yet. Earlier than any real timestamp.
_MIN_TIME_SENTINEL = -(1 << 50)


def start_service_usage(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Append per-service counts of starts, early logins and unused starts to ``<output>/hours`` as windows finalize.

    State is stored in ``<output>/open``: the deduplicated events of open hourly windows, with each topic's max event
    time in the commit metadata. A redelivered message is either deduplicated against this state or dropped as late by
    the watermark.
    """
    hourly_table, state_table = (
        VersionedTable(messages.sparkSession, f"{output}/{name}")
        for name in ("hours", "open")
    )
    event_seconds = epoch_seconds(F.col("time"))

    def compute_watermark(max_event_times: dict[str, int]) -> int:
        return min(max_event_times.values()) - int(WATERMARK_DELAY.total_seconds())

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        last_commit = state_table.newest()
        max_event_times = {
            topic: last_commit.marks[topic] if last_commit else _MIN_TIME_SENTINEL
            for topic in (HOSTS, LOGINS)
        }
        on_time_df = _decode(batch_df).filter(
            event_seconds > compute_watermark(max_event_times)
        )
        with staged(
            (
                on_time_df.unionByName(state_table.read())
                if last_commit
                else on_time_df
            ).distinct()
        ) as events:
            for topic, max_time in (
                events.groupBy("topic").agg(F.max(event_seconds)).collect()
            ):
                max_event_times[topic] = max(max_event_times[topic], max_time)
            window_end_cutoff = (
                compute_watermark(max_event_times)
                - int(LOGIN_JOIN_RANGE.latest.total_seconds())
                - 1
            )
            is_final = (
                event_seconds < window_end_cutoff // SECONDS_PER_HOUR * SECONDS_PER_HOUR
            )
            if not is_committed(hourly_table, metadata):
                host_starts, logins = (
                    events.filter(F.col("topic") == topic) for topic in (HOSTS, LOGINS)
                )
                hourly_table.append(
                    _aggregate_usage(host_starts.filter(is_final), logins), metadata
                )
            state_table.overwrite(
                events.filter(~is_final), {**metadata, **max_event_times}
            )

    return commit_batches(messages, state_table, process_batch, run)


@job
def service_usage_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return per-service usage for finalized hourly windows."""
    replay_result = replay(
        start_service_usage,
        read_table(spark, data_dir, "cloud_messages"),
        F.col("batch_no"),
    )
    return VersionedTable(spark, f"{replay_result.output}/hours").read()


def _decode(messages: DataFrame) -> DataFrame:
    """Parse messages into their deduplication key: ``topic``, ``host_id``, ``time`` and ``subject``.

    ``subject`` is the service for a host start and the user ID for a login.
    """
    events_by_topic = {
        HOSTS: decode_hosts(messages).select("host_id", "start_time", "service"),
        LOGINS: decode_logins(messages).select("host_id", "login_time", "user_id"),
    }
    normalized_by_topic = {
        topic: df.toDF("host_id", "time", "subject")
        for topic, df in events_by_topic.items()
    }
    return labelled_union("topic", normalized_by_topic).dropna(subset="host_id")


def _aggregate_usage(host_starts: DataFrame, logins: DataFrame) -> DataFrame:
    """Count host starts, unused starts and logins per hour and service.

    Logins are pre-aggregated by host and minute, so each start joins to at most 16 rows, even for a hot key.
    """
    host_starts = host_starts.select(
        "host_id", F.col("subject").alias("service"), F.col("time").alias("start_time")
    )
    logins_per_minute = logins.groupBy(
        "host_id", F.col("time").alias("login_time")
    ).agg(F.count("*").alias("logins"))
    joined_df = interval_join(
        host_starts, logins_per_minute, ["host_id"], LOGIN_JOIN_RANGE, "left"
    )
    logins_per_start = joined_df.groupBy(*host_starts.columns).agg(
        F.zeroifnull(F.sum("logins")).alias("logins")
    )
    return logins_per_start.groupBy(
        floor_time(F.col("start_time"), SECONDS_PER_HOUR).alias("window_start"),
        "service",
    ).agg(
        F.count("*").alias("n_starts"),
        F.count_if(F.col("logins") == 0).alias("n_unused"),
        F.sum("logins").alias("n_logins"),
    )
