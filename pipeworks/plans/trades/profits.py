"""Profit and largest trades over event-time windows. Each ``start_`` function takes a stream with a ``payload``."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.parsing import parse_timestamp
from pipeworks.operators.aggregates import aggregate_time_windows
from pipeworks.operators.decoding import decode_json, select_evaluated_once
from pipeworks.operators.reshape import recode
from pipeworks.operators.windows import SplitWindow
from pipeworks.plans import job
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import VERSION_COLUMN
from pipeworks.storage import checkpoint_to_parquet
from pipeworks.streaming.replay import ReplayResult, drain, replay
from pipeworks.streaming.runs import RunConfig, QueryStarter
from pipeworks.streaming.sinks import append_to_folder, upsert_into
from pipeworks.streaming.sources import stream_table
from pipeworks.streaming.watermarks import restore_event_times, with_watermark

TRADE_SCHEMA = "id string, type string, amount int, time string"
TIME_PATTERN = "dd-MM-yyyy-HH-mm"

PROFIT_WINDOW = "5 minutes"
PROFIT_LATENESS = "15 minutes"
LARGEST_WINDOW = "15 minutes"
LARGEST_SLIDE = "5 minutes"
LARGEST_LATENESS = "30 minutes"

_WINDOW_BOUNDS = ("window_start", "window_end")
# The update history is read after the replay finishes, so retention must cover the entire replay.
_FULL_REPLAY_DURATION = timedelta(days=36_500)


def decode_trades(messages: DataFrame) -> DataFrame:
    """Parse ``symbol``, ``type``, ``amount`` and ``time``, dropping messages with invalid JSON or timestamps."""
    parsed_df = decode_json(messages.select("payload"), "payload", TRADE_SCHEMA)
    event_time = parse_timestamp(F.col("time"), TIME_PATTERN)
    return select_evaluated_once(
        parsed_df, "type", "amount", symbol=F.col("id"), time=event_time
    ).dropna(subset="time")


def window_table(spark: SparkSession, path: str, *keys: str) -> KeyedTable:
    """Return the table of latest aggregates, keyed by window start and any additional ``keys``."""
    return KeyedTable(spark, path, ["window_start", *keys])


def start_closed_windows(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Append each five-minute window's profit to a directory once, after the watermark passes the window end."""
    return append_to_folder(_aggregate_profits_with_watermark(messages), output, run)


def start_window_updates(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Upsert the five-minute profits updated by each micro-batch, dropping late trades for expired windows."""
    return upsert_into(
        _aggregate_profits_with_watermark(messages),
        window_table(messages.sparkSession, output),
        run,
    )


def start_all_profits(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Upsert profit per five-minute window with no watermark, so late trades are always included."""
    return upsert_into(
        _aggregate_profits(decode_trades(messages)),
        window_table(messages.sparkSession, output),
        run,
    )


def start_profits_by_symbol(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Upsert profit per symbol and five-minute window with no watermark, so late trades are always included."""
    table = window_table(messages.sparkSession, output, "symbol")
    return upsert_into(
        _aggregate_profits(decode_trades(messages), "symbol"), table, run
    )


def start_largest_trades(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Upsert the maximum trade amount per 15-minute window, sliding every 5 minutes, until the window expires."""
    trades = with_watermark(decode_trades(messages), "time", LARGEST_LATENESS)
    max_trades = aggregate_time_windows(
        trades, "time", LARGEST_WINDOW, slide=LARGEST_SLIDE, max_trade=F.max("amount")
    )
    return upsert_into(
        restore_event_times(max_trades, *_WINDOW_BOUNDS),
        window_table(messages.sparkSession, output),
        run,
    )


def with_running_profit_and_rank(profits: DataFrame) -> DataFrame:
    """Add a running profit total in time order and a rank by descending profit to the stored window aggregates."""
    running_df = (
        SplitWindow(profits, [], ["window_start"])
        .running_sum("running_profit", F.col("profit"))
        .result()
    )
    rank_keys = {
        "unranked": F.col("profit").isNull(),
        "reversed": F.bitwise_not("profit"),
    }
    rank_window = SplitWindow(
        checkpoint_to_parquet(running_df.withColumns(rank_keys)),
        ["unranked"],
        ["reversed", "window_start"],
    )
    ranked_df = rank_window.rank("profit_rank", by=["reversed"]).result()
    return ranked_df.withColumn(
        "profit_rank", F.when(~F.col("unranked"), F.col("profit_rank"))
    ).drop(*rank_keys)


@job
def trade_profit_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic batch by batch and return the profit of each finalized five-minute window."""
    return spark.read.parquet(
        _replay(spark, data_dir, start_closed_windows, release_held_rows=True).output
    )


@job
def trade_profit_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the updated five-minute profits emitted by each batch."""

    def start_with_full_retention(
        messages: DataFrame, output: str, run: RunConfig
    ) -> StreamingQuery:
        return start_window_updates(
            messages, output, replace(run, retention=_FULL_REPLAY_DURATION)
        )

    replay_result = _replay(spark, data_dir, start_with_full_retention)
    table = window_table(spark, replay_result.output)
    upserts = table.upserts()
    batch_by_version = {
        commit.version: batch_no
        for commit, batch_no in zip(upserts, replay_result.progress)
    }
    updates = recode(
        table.versions.read_written(upserts),
        VERSION_COLUMN,
        batch_by_version,
        "batch_no",
    )
    return updates.select(
        F.col("batch_no").cast("int"), "window_start", "window_end", "profit"
    )


@job
def trade_max_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic batch by batch and return the maximum trade per sliding window, including open windows."""
    return window_table(
        spark, _replay(spark, data_dir, start_largest_trades).output
    ).read()


@job
def trade_profit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the complete table of profit per symbol and five-minute window."""
    messages = stream_table(spark, data_dir, "trade_messages")
    return window_table(
        spark, drain(start_profits_by_symbol, messages), "symbol"
    ).read()


@job
def trade_profit_running_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream five-minute profits into a table, then add running totals and ranks, which require a batch query."""
    messages = stream_table(spark, data_dir, "trade_messages")
    profits = window_table(spark, drain(start_all_profits, messages)).read()
    return with_running_profit_and_rank(profits.select("window_start", "profit"))


def _signed_amount() -> Column:
    amount = F.col("amount").cast("bigint")
    return F.when(F.col("type") == "sell", -amount).otherwise(amount)


def _aggregate_profits(trades: DataFrame, *keys: str) -> DataFrame:
    return aggregate_time_windows(
        trades, "time", PROFIT_WINDOW, keys=keys, profit=F.sum(_signed_amount())
    )


def _aggregate_profits_with_watermark(messages: DataFrame) -> DataFrame:
    return restore_event_times(
        _aggregate_profits(
            with_watermark(decode_trades(messages), "time", PROFIT_LATENESS)
        ),
        *_WINDOW_BOUNDS,
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    start_query: QueryStarter,
    release_held_rows: bool = False,
) -> ReplayResult:
    messages = read_table(spark, data_dir, "trade_messages").select(
        "batch_no", "payload"
    )
    return replay(
        start_query, messages, F.col("batch_no"), release_held_rows=release_held_rows
    )
