"""Streaming jobs that join logins to hosts and employees.

Each ``start_`` function takes a stream with ``topic``, ``msg_id`` and ``payload`` columns. ``backlog`` is a static
DataFrame with the same columns, sampled to detect hot ``host_id`` join keys.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.parsing import parse_timestamp
from pipeworks.operators.decoding import decode_json, select_evaluated_once
from pipeworks.operators.joins import TimeBand
from pipeworks.operators.skew import HotKeys, find_hot_keys_in_sample, sample_for_skew
from pipeworks.plans import job
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.storage import staged
from pipeworks.streaming.joins import EventTimeStream, append_outer_join, join_streams
from pipeworks.streaming.replay import drain, replay
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import append_to_folder, commit_batches
from pipeworks.streaming.sources import stream_table

HOSTS, LOGINS = "hosts", "logins"
HOST_SCHEMA = "id string, type string, service string, start_time string"
LOGIN_SCHEMA = "id string, user string, login string, host_id string"
TIME_PATTERN = "dd-MM-yyyy-HH-mm"

WATERMARK_DELAY = "30 minutes"
LOGIN_JOIN_RANGE = TimeBand("start_time", "login_time", latest=timedelta(minutes=15))

_JOIN_OUTPUT_COLUMNS = (
    "host_msg_id",
    "login_msg_id",
    "host_id",
    "host_type",
    "service",
    "start_time",
    "user_id",
    "user_name",
    "login_time",
)


def decode_hosts(messages: DataFrame) -> DataFrame:
    """Parse host start events, dropping messages with malformed JSON or an invalid timestamp."""
    return select_evaluated_once(
        _decode(messages, HOSTS, HOST_SCHEMA),
        "service",
        host_msg_id=F.col("msg_id"),
        host_id=F.col("id"),
        host_type=F.col("type"),
        start_time=parse_timestamp(F.col("start_time"), TIME_PATTERN),
    ).dropna(subset="start_time")


def decode_logins(messages: DataFrame) -> DataFrame:
    """Parse login events, dropping messages with malformed JSON or an invalid timestamp."""
    return select_evaluated_once(
        _decode(messages, LOGINS, LOGIN_SCHEMA),
        "host_id",
        login_msg_id=F.col("msg_id"),
        user_id=F.col("id"),
        user_name=F.col("user"),
        login_time=parse_timestamp(F.col("login"), TIME_PATTERN),
    ).dropna(subset="login_time")


def employee_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["id"])


def start_host_logins(
    messages: DataFrame, output: str, run: RunConfig, *, backlog: DataFrame
) -> StreamingQuery:
    """Inner join host starts to logins on ``host_id`` and append the matches to ``output``."""
    joined_df = join_streams(
        *_build_join_streams(messages),
        ["host_id"],
        run,
        partial(_find_hot_host_keys, backlog),
    )
    return append_to_folder(joined_df.select(*_JOIN_OUTPUT_COLUMNS), output, run)


def start_first_logins(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    *,
    backlog: DataFrame,
    how: str = "left",
) -> StreamingQuery:
    """Outer join each host start to the logins in the following 15 minutes and append the result.

    A ``left`` join emits an unmatched host with null login columns once no match can arrive. A ``right`` join emits
    unmatched logins instead, and a ``full`` join emits both.
    """
    table = VersionedTable(messages.sparkSession, output)
    streams = _build_join_streams(messages)
    return append_outer_join(
        *streams,
        ["host_id"],
        LOGIN_JOIN_RANGE,
        how,
        table,
        run,
        partial(_find_hot_host_keys, backlog),
    )


def start_last_logins(
    messages: DataFrame, output: str, run: RunConfig, *, staff: DataFrame
) -> StreamingQuery:
    """Upsert ``last_login`` into a copy of ``staff``. An older login never overwrites a newer one."""
    employees = employee_table(messages.sparkSession, output)
    employees.start_with(staff)

    def upsert_batch(logins: DataFrame, metadata: CommitMetadata) -> None:
        is_newer = F.isnull("last_login") | (F.col("latest") > F.col("last_login"))
        with staged(
            logins.groupBy(F.col("user_id").alias("id")).agg(
                F.max("login_time").alias("latest")
            )
        ) as latest_df:
            updates_df = (
                employees.read(only=latest_df).join(latest_df, "id").filter(is_newer)
            )
            employees.upsert(
                updates_df.withColumn("last_login", F.col("latest")).drop("latest"),
                metadata,
            )

    return commit_batches(
        decode_logins(messages).select("user_id", "login_time"),
        employees.versions,
        upsert_batch,
        run,
    )


@job
def host_login_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics in micro-batches and return all host-login matches, excluding late events."""
    messages = read_table(spark, data_dir, "cloud_messages")
    return spark.read.parquet(
        replay(
            partial(start_host_logins, backlog=messages), messages, F.col("batch_no")
        ).output
    )


@job
def host_login_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return hosts with their first logins, or with nulls once no match can arrive."""
    return _replay_outer_join(read_table(spark, data_dir, "cloud_messages"), "left")


@job
def host_login_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return hosts with their first logins, plus unmatched rows from both sides."""
    return _replay_outer_join(read_table(spark, data_dir, "cloud_messages"), "full")


@job
def last_login_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the login stream into a keyed copy of the staff table and return each employee's last login."""
    start_query = partial(start_last_logins, staff=read_table(spark, data_dir, "staff"))
    employees = employee_table(
        spark, drain(start_query, stream_table(spark, data_dir, "cloud_messages"))
    )
    return employees.read().select("id", "name", "last_login")


def _replay_outer_join(messages: DataFrame, how: str) -> DataFrame:
    start_query = partial(start_first_logins, backlog=messages, how=how)
    output = replay(
        start_query, messages, F.col("batch_no"), release_held_rows=True
    ).output
    return (
        VersionedTable(messages.sparkSession, output)
        .read()
        .select(*_JOIN_OUTPUT_COLUMNS)
    )


def _find_hot_host_keys(backlog: DataFrame) -> HotKeys:
    sample_df = sample_for_skew(backlog)
    return find_hot_keys_in_sample(
        ["host_id"], decode_hosts(sample_df), decode_logins(sample_df)
    )


def _decode(messages: DataFrame, topic: str, schema: str) -> DataFrame:
    return decode_json(
        messages.filter(F.col("topic") == topic).select("msg_id", "payload"),
        "payload",
        schema,
    )


def _build_join_streams(messages: DataFrame) -> tuple[EventTimeStream, EventTimeStream]:
    return (
        EventTimeStream(
            decode_hosts(messages).dropna(subset="host_id"),
            "start_time",
            WATERMARK_DELAY,
        ),
        EventTimeStream(
            decode_logins(messages).dropna(subset="host_id"),
            "login_time",
            WATERMARK_DELAY,
        ),
    )
