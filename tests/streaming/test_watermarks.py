"""Tests for watermark initialization and recovery after a restart."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pipeworks import storage
from pipeworks.plans import all_jobs
from pipeworks.plans.cloud import logins
from pipeworks.plans.phones.actions import phone_action_dedup
from pipeworks.plans.phones.health import start_pairing
from pipeworks.plans.sales.attribution import start_attribution
from pipeworks.sources.tables import SCHEMAS, read_table
from pipeworks.streaming.replay import replay
from tests.awkward_tables import (
    ROWS,
    action,
    health,
    make_host_message,
    login,
    add_row_numbers,
    make_trade_message,
)
from tests.building import make_arrow_table, at
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans.test_against_sql import get_job_sql
from tests.streaming.feeding import StreamHarness

EPOCH_BOUNDARY_TIMES = [datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1)]

# After the second batch both streams have reached event time 20:00, so the last action is late.
CATCH_UP_BATCHES = [
    [action(1, "p", "20:00"), health(1, "p", "02:00")],
    [health(2, "p", "20:00")],
    [action(3, "p", "10:00")],
]
EXPECTED_CATCH_UP_PAIRS = [(at("20:00"), at("02:00")), (at("20:00"), at("20:00"))]


@pytest.fixture(scope="module")
def early_dir(spark, tmp_path_factory) -> str:
    """Write a first batch with timestamps near the Unix epoch (unset clocks) and a second with recent timestamps."""

    def with_epoch_boundary_times(*messages: tuple) -> list[tuple]:
        formatted_times = [f"{time:%d-%m-%Y-%H-%M}" for time in EPOCH_BOUNDARY_TIMES]
        return [
            (*row[:2], row[2].replace("01-03-2024-00-00", time))
            for row in messages
            for time in formatted_times
        ]

    epoch_cloud_messages = with_epoch_boundary_times(
        make_host_message(1, "1", "00-00"),
        login(1, "1", "00-00"),
        make_host_message(1, "2", "00-00"),
    )
    tables = {
        "trade_messages": add_row_numbers(
            [
                *with_epoch_boundary_times(make_trade_message(1, "00-00")),
                make_trade_message(2, "10-00"),
            ]
        ),
        "cloud_messages": add_row_numbers(
            [
                *epoch_cloud_messages,
                make_host_message(2, "3", "10-00"),
                login(2, "3", "10-00"),
            ]
        ),
        "phone_events": [
            ("p", feed, None, None, time, 1)
            for feed in ("actions", "health")
            for time in EPOCH_BOUNDARY_TIMES
        ],
        "events": [
            (1, time, 1, event_type, None, None)
            for event_type in ("view", "click")
            for time in EPOCH_BOUNDARY_TIMES
        ],
    }
    data_dir = tmp_path_factory.mktemp("early")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "trade_profit_closed_windows",
        "trade_profit_window_updates",
        "trade_max_sliding_windows",
        "host_login_stream_join",
        "host_login_outer_join",
        "host_login_full_outer_join",
        "service_usage_stream_report",
        "phone_health_stream_join",
        "view_click_stream_attribution",
    ],
)
def test_first_batch_accepts_pre_epoch_timestamps(spark, early_dir, name):
    result_df = all_jobs()[name](spark, early_dir)
    assert result_df.count() >= 2
    assert_matches_sql(result_df, early_dir, get_job_sql(all_jobs()[name]))


def test_deduplication_keeps_pre_epoch_actions(spark, early_dir):
    assert_same_rows(
        phone_action_dedup(spark, early_dir),
        [("p", time, None) for time in EPOCH_BOUNDARY_TIMES],
    )


@pytest.mark.parametrize("moves_atomically", [True, False])
def test_stream_join_replay_is_consistent_with_or_without_atomic_rename(
    spark, table, monkeypatch, moves_atomically
):
    monkeypatch.setattr(
        storage, "moves_folders_atomically", lambda *_: moves_atomically
    )
    events_df = table(SCHEMAS["phone_events"], *sum(CATCH_UP_BATCHES, []))
    output = replay(
        partial(start_pairing, backlog=events_df), events_df, F.col("batch_no")
    ).output
    assert_same_rows(
        spark.read.parquet(output).select("action_ts", "health_ts"),
        EXPECTED_CATCH_UP_PAIRS,
    )


def test_restart_restores_watermark_of_leading_stream(spark, table, tmp_path):
    harness = StreamHarness(spark, tmp_path, SCHEMAS["phone_events"])
    for batch in CATCH_UP_BATCHES:
        harness.run(start_pairing, batch, backlog=table(SCHEMAS["phone_events"]))
    assert_same_rows(
        spark.read.parquet(harness.output).select("action_ts", "health_ts"),
        EXPECTED_CATCH_UP_PAIRS,
    )


@pytest.mark.parametrize(
    ("name", "source", "start", "batch_of"),
    [
        (
            "host_login_stream_join",
            "cloud_messages",
            logins.start_host_logins,
            lambda row: row[1],
        ),
        (
            "phone_health_stream_join",
            "phone_events",
            start_pairing,
            lambda row: row[-1],
        ),
        (
            "view_click_stream_attribution",
            "events",
            start_attribution,
            lambda row: row[3] != "view",
        ),
    ],
)
def test_stream_join_recovers_from_crash_and_restarts(
    spark, awkward_dir, tmp_path, name, source, start, batch_of
):
    harness = StreamHarness(spark, tmp_path, SCHEMAS[source])
    backlog_df = read_table(spark, awkward_dir, source)
    for batch_index, batch_key in enumerate(sorted(set(map(batch_of, ROWS[source])))):
        harness.run(
            start,
            [row for row in ROWS[source] if batch_of(row) == batch_key],
            backlog=backlog_df,
        )
        if batch_index == 0:
            harness.crash_before_last_commit()
    assert_matches_sql(
        spark.read.parquet(harness.output), awkward_dir, get_job_sql(all_jobs()[name])
    )
