"""Streaming aggregations of spending per account. A purchase is a debit with a non-null amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.times import utc_date
from pipeworks.plans import job
from pipeworks.sources.keyed import KeyedTable
from pipeworks.streaming.aggregates import maintain_trailing_totals
from pipeworks.streaming.replay import drain
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import upsert_into
from pipeworks.streaming.sources import stream_table

TRAILING_DAYS = 7


def spending_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["accno"])


def start_running_totals(
    operations: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Start a streaming query that upserts each account's cumulative spending and purchase count."""
    grouped = _filter_purchases(operations).groupBy("accno")
    totals = grouped.agg(
        F.sum("amount").alias("total"), F.count("*").alias("n_purchases")
    )
    return upsert_into(totals, spending_table(operations.sparkSession, output), run)


def start_trailing_week(
    operations: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Maintain each account's spending over the last seven UTC days, evicting older purchases and inactive accounts."""
    purchases = _filter_purchases(operations).withColumn(
        "day", utc_date(F.col("op_time"))
    )
    return maintain_trailing_totals(
        purchases, spending_table(operations.sparkSession, output), TRAILING_DAYS, run
    )


@job
def spending_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log and return each account's total spending."""
    return spending_table(
        spark, drain(start_running_totals, stream_table(spark, data_dir, "account_ops"))
    ).read()


@job
def spending_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log and return spending over its last seven days for accounts with a purchase in that period."""
    totals = spending_table(
        spark, drain(start_trailing_week, stream_table(spark, data_dir, "account_ops"))
    ).read()
    return totals.select("accno", "total", F.col("last_day").alias("last_shopped"))


def _filter_purchases(operations: DataFrame) -> DataFrame:
    return operations.filter(F.col("operation") == "debit").dropna(
        subset=["accno", "amount"]
    )
