"""Daily account balance snapshots, maintained by a streaming query that deletes expired versions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.plans import job
from pipeworks.sources.records import from_records
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import (
    DEFAULT_RETENTION,
    VERSION_COLUMN,
    CommitMetadata,
    VersionedTable,
)
from pipeworks.streaming.replay import replay
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import commit_batches

_VERSIONS_SCHEMA = "version int, posted_on date, accno string, balance bigint"


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def start_balances(
    operations: DataFrame,
    output: str,
    run: RunConfig,
    *,
    retention: timedelta = DEFAULT_RETENTION,
    clock: Callable[[date], datetime] = utc_midnight,
) -> StreamingQuery:
    """Commit all account balances (credits minus debits) as a new version after each micro-batch.

    Each micro-batch must contain complete posting days. ``clock`` maps a version's latest posting date to its commit
    timestamp. Versions superseded more than ``retention`` before that timestamp are deleted.
    """
    posting_date = None
    table = VersionedTable(operations.sparkSession, output, lambda: clock(posting_date))

    def update_balances(batch: DataFrame, commit_metadata: CommitMetadata) -> None:
        nonlocal posting_date
        posting_date = batch.agg(F.max("posted_on")).first()[0] or posting_date
        if posting_date is None:
            return
        amounts = _get_balance_movements(batch)
        if table.newest():
            amounts = amounts.unionByName(table.read().drop("posted_on"))
        balances = amounts.groupBy("accno").agg(F.sum("balance").alias("balance"))
        table.overwrite(
            balances.withColumn("posted_on", F.lit(posting_date)), commit_metadata
        )

    return commit_batches(
        operations, table, update_balances, replace(run, retention=retention)
    )


@job
def account_balance_stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log day by day and return the balances in every version that has not expired."""
    operations = read_table(spark, data_dir, "account_ops").drop("holder_id", "op_time")
    table = VersionedTable(
        spark, replay(start_balances, operations, F.unix_date("posted_on")).output
    )
    if table.newest() is None:
        return from_records(spark, [], _VERSIONS_SCHEMA)
    versions = table.read_written(table.commits(since=table.first_readable()))
    return versions.select(
        F.col(VERSION_COLUMN).alias("version"), "posted_on", "accno", "balance"
    )


def _get_balance_movements(operations: DataFrame) -> DataFrame:
    """Return signed balance changes. Duplicates share a posting date, so deduplicating within a batch is enough."""
    operation = F.col("operation")
    amount = F.col("amount")
    signed_amount = F.when(operation == "credit", amount).when(
        operation == "debit", -amount
    )
    return (
        operations.select("op_id", "accno", signed_amount.alias("balance"))
        .dropna()
        .distinct()
        .drop("op_id")
    )
