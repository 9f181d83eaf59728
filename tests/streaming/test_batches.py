"""Tests for streaming output and state eviction across micro-batches."""

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pipeworks import storage
from pipeworks.operators.joins import TimeBand
from pipeworks.operators.skew import LEFT_SALTS, RIGHT_SALTS, HotKeys, row_hash
from pipeworks.plans.accounts import spending
from pipeworks.plans.phones import actions, health
from pipeworks.plans.trades import profits
from pipeworks.plans.words import counts
from pipeworks.sources.tables import SCHEMAS
from pipeworks.sources.versioned import VersionedTable
from pipeworks.streaming.joins import EventTimeStream, append_outer_join
from pipeworks.streaming.progress import build_progress_report
from pipeworks.streaming.replay import drain, replay
from pipeworks.streaming.sinks import append_to_folder
from tests import awkward_tables
from tests.awkward_tables import action, add_row_numbers, make_trade_message
from tests.building import at
from tests.comparing import assert_same_rows, to_tuples
from tests.streaming.feeding import StreamHarness


def read_last_commit_rows(table: VersionedTable) -> list[tuple]:
    return to_tuples(table.read_written([table.commit()]).drop("_version", "days"))


@pytest.mark.parametrize(
    ("changes_only", "untouched"), [(False, [("b", 1)]), (True, [])]
)
def test_word_count_emits_all_or_only_changed_totals(
    spark, tmp_path, changes_only, untouched
):
    harness = StreamHarness(spark, tmp_path, "text string")
    for text in ("a b", "a c"):
        harness.run(counts.start_word_count, [(text,)], changes_only=changes_only)
    assert_same_rows(
        read_last_commit_rows(VersionedTable(spark, harness.output)),
        [("a", 2), ("c", 1), *untouched],
    )


@pytest.mark.parametrize("moves_atomically", [True, False])
def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, table, monkeypatch, moves_atomically
):
    monkeypatch.setattr(
        storage, "moves_folders_atomically", lambda *_: moves_atomically
    )
    trades = [
        make_trade_message(1, "07-55", "1"),
        make_trade_message(2, "07-59", "2"),
        make_trade_message(3, "08-15", "4"),
        make_trade_message(4, "07-57", "8"),
    ]
    messages_df = table(SCHEMAS["trade_messages"], *add_row_numbers(trades))
    replay_result = replay(profits.start_closed_windows, messages_df, F.col("batch_no"))
    assert to_tuples(spark.read.parquet(replay_result.output)) == [
        (at("07:55"), at("08:00"), 3)
    ]
    progress_df = build_progress_report(
        spark, replay_result.query, replay_result.progress.values()
    )
    assert to_tuples(progress_df.select("state_rows", "late_rows", "is_active"))[
        2:
    ] == [(2, 0, False), (1, 1, False)]


def test_trailing_totals_evict_expired_purchases_and_idle_accounts(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "accno string, amount bigint, op_time timestamp, operation string",
    )

    def process_purchase(accno: str, amount: int | None, day: int) -> list[tuple]:
        harness.run(
            spending.start_trailing_week,
            [(accno, amount, at("23:00", f"2024-04-{day}"), "debit")],
        )
        return sorted(
            to_tuples(
                spending.spending_table(spark, harness.output)
                .read()
                .select("accno", "total")
            )
        )

    assert process_purchase("a", None, 30) == []
    assert process_purchase("a", 1, 11) == [("a", 1)]
    assert process_purchase("b", 2, 10) == [("a", 1), ("b", 2)]
    assert read_last_commit_rows(VersionedTable(spark, harness.output)) == [
        ("b", 2, date(2024, 4, 10))
    ]
    assert process_purchase("a", 4, 17) == [("a", 5)]
    assert process_purchase("a", 8, 10) == [("a", 5)]
    assert process_purchase("c", 16, 18) == [("a", 4), ("c", 16)]


def test_rows_are_logged_and_counted_exactly_once_after_crash_between_commits(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, SCHEMAS["phone_events"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "overwrite", lambda *_: 1 / 0)
        harness.run(
            actions.start_deduplication,
            [action(1, "p", "10:00"), action(1, "p", "10:00")],
        )
    second_batch = [
        action(2, "p", "10:00"),
        action(2, "q", "10:00"),
        action(2, "p", "10:01", None),
    ]
    harness.run(actions.start_deduplication, second_batch)
    assert VersionedTable(spark, f"{harness.output}/actions").read().count() == 3
    assert_same_rows(
        VersionedTable(spark, f"{harness.output}/counts").read(),
        [("open", 2), (None, 1)],
    )


def test_enrichment_can_keep_only_matched_rows(
    spark, table, tmp_path, without_broadcast
):
    harness = StreamHarness(spark, tmp_path, SCHEMAS["phone_events"])
    stream_rows = [
        action(1, "hot", f"10:{second // 60:02}:{second % 60:02}")
        for second in range(600)
    ]
    stream_rows.append(action(1, "unknown", None))
    static_df = table(
        SCHEMAS["phone_events"], *stream_rows, awkward_tables.health(1, "hot", None)
    )
    harness.run(
        health.start_enrichment, stream_rows, stored=static_df, matched_only=True
    )
    assert to_tuples(
        spark.read.parquet(harness.output).groupBy("phone_id", "matched").count()
    ) == [("hot", True, 600)]


def test_duplicate_stream_rows_get_distinct_deterministic_hashes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "n int")
    harness.deliver([(1,)] * 50)
    stream_df = harness.stream()
    hashed_df = stream_df.withColumn("n", row_hash(stream_df))
    results = [
        to_tuples(spark.read.parquet(drain(append_to_folder, hashed_df)))
        for _ in range(2)
    ]
    assert len(set(results[0])) == 50 and results[0] == results[1]


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_salted_outer_join_emits_each_unmatched_row_once_across_restarts(
    spark, tmp_path, how
):
    minutes_by_side = {
        "l": [0, 0, 3, 7, 20, 39, 55],
        "r": [1, 8, 8, 16, 33, 40, 41, 56, 57],
    }
    event_specs = [
        (side, key, minute)
        for side in minutes_by_side
        for key in ("hot", "cold")
        for minute in minutes_by_side[side]
    ]
    events = [
        (side, key, at("10:00") + timedelta(minutes=minute))
        for side, key, minute in event_specs
    ]
    time_band = TimeBand("l", "r", timedelta(minutes=2))
    salt_counts = pa.table({"key": ["hot"], LEFT_SALTS: [2], RIGHT_SALTS: [3]})
    hot_key_results = [HotKeys(salt_counts, from_arrow_schema(salt_counts.schema))]
    queries = []

    def select_side(df, side):
        return df.where(df.side == side).select("key", df.ts.alias(side))

    def start_join(stream_df, output, run_config):
        sides = (
            EventTimeStream(select_side(stream_df, side), side, "0 seconds")
            for side in minutes_by_side
        )
        queries.append(
            append_outer_join(
                *sides,
                ["key"],
                time_band,
                how,
                VersionedTable(spark, output),
                run_config,
                hot_key_results.pop,
            )
        )
        return queries[-1]

    # Each event is delivered three times, in separate files.
    harness = StreamHarness(spark, tmp_path, "side string, key string, ts timestamp")
    for is_second_run, flush_rows in (
        (False, []),
        (True, [(side, "flush", at("23:00")) for side in minutes_by_side]),
    ):
        batch_rows = [row for row in events if (row[2] >= at("10:40")) == is_second_run]
        harness.deliver(batch_rows)
        harness.deliver(batch_rows)
        harness.run(start_join, batch_rows + flush_rows)

    left_df, right_df = (
        select_side(spark.read.parquet(str(harness.landing)), side)
        for side in minutes_by_side
    )
    expected_df = left_df.join(
        right_df.toDF("other", "r"),
        (F.col("key") == F.col("other")) & time_band.condition(),
        how,
    )
    assert_same_rows(
        VersionedTable(spark, harness.output).read(),
        expected_df.select(F.coalesce("key", "other"), "l", "r"),
    )
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 2
