"""Reports and enrichments of the account log."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pipeworks.functions.numbers import WIDE_INTEGER, rounded_quotient
from pipeworks.functions.times import (
    SECONDS_PER_HOUR,
    WEEKEND,
    epoch_seconds,
    floor_time,
    utc_date,
    to_local_timestamp,
)
from pipeworks.operators.aggregates import last_per_key, aggregate_subtotals
from pipeworks.operators.custom import register_udf
from pipeworks.operators.dimensions import get_current_versions, is_active
from pipeworks.operators.joins import lookup_join, salted_join
from pipeworks.operators.reshape import pivot, recode
from pipeworks.operators.windows import SplitWindow
from pipeworks.plans import job
from pipeworks.sources.tables import read_table

# Maps each operation to its type. The last label is intentionally misspelled: downstream consumers expect it.
OPERATION_TYPES = {
    "debit": "transactional",
    "credit": "transactional",
    "view": "non-transctional",
}

BUSY_OPERATIONS_THRESHOLD = 50
BRANCH_TIME_ZONE = "America/New_York"
ESTIMATE_RELATIVE_ERROR = 0.03


def get_account_operations(operations: DataFrame, accno: str) -> DataFrame:
    """Return one account's deduplicated operations. Predicate pushdown lets the scan skip data without the account."""
    return operations.filter(F.col("accno") == accno).distinct()


@job
def account_holder_skewed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to its active holder's name and city, salting hot keys to spread them across tasks."""
    operations = read_table(spark, data_dir, "account_ops").select(
        "op_id", "accno", "holder_id", "amount"
    )
    holders = read_table(spark, data_dir, "person_dim").filter(is_active())
    return salted_join(
        operations,
        holders.select(F.col("id").alias("holder_id"), "name", "city"),
        ["holder_id"],
    )


@job
def account_last_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest operation by event time rather than posting date."""
    operations = read_table(spark, data_dir, "account_ops").select(
        "accno", "op_id", "operation", "amount", "op_time"
    )
    return last_per_key(
        operations.filter(F.col("accno").isNotNull()), ["accno"], ["op_time", "op_id"]
    )


@job
def account_op_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's timestamp in epoch seconds, truncated to the UTC hour, and in the branch's time zone."""
    op_time = F.col("op_time")
    local_time = to_local_timestamp(op_time, BRANCH_TIME_ZONE)
    operations = (
        read_table(spark, data_dir, "account_ops").select("op_id", "op_time").distinct()
    )
    return operations.select(
        "op_id",
        epoch_seconds(op_time).alias("epoch_seconds"),
        floor_time(op_time, SECONDS_PER_HOUR).alias("utc_hour"),
        local_time.cast("string").alias("local_time"),
        local_time.cast("date").alias("local_date"),
    )


@job
def account_operation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each operation as transactional or non-transactional. Unknown operations get a null label."""
    operations = read_table(spark, data_dir, "account_ops").select(
        "op_id", "accno", "operation", "amount"
    )
    return recode(operations, "operation", OPERATION_TYPES, "op_type")


@job
def account_weekend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's Saturday and Sunday debit and credit totals into four columns."""
    weekday = F.dayname(utc_date(F.col("op_time")))
    operation_names = ("debit", "credit")
    is_weekend_transaction = weekday.isin(*WEEKEND) & F.col("operation").isin(
        *operation_names
    )
    # Other rows only keep their account in the output, so null them out to deduplicate them before the shuffle.
    entry = F.when(
        is_weekend_transaction,
        F.struct("op_id", F.lower(weekday).alias("weekday"), "operation", "amount"),
    )
    operations = read_table(spark, data_dir, "account_ops").select(
        "accno", entry.alias("entry")
    )
    entries = operations.select("accno", "entry.*").distinct()
    pivot_values = list(product(map(str.lower, WEEKEND), operation_names))
    return pivot(
        entries, ["accno"], ["weekday", "operation"], "amount", F.sum, pivot_values
    )


@job
def amount_parity_custom_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each amount as even or odd with a Python UDF, called from both the DataFrame API and SQL."""

    def compute_parity(amounts: pa.Array) -> pa.Array:
        return pc.if_else(pc.equal(pc.bit_wise_and(amounts, 1), 0), "even", "odd")

    parity_udf = register_udf(spark, "amount_parity", compute_parity, "string")
    return read_table(spark, data_dir, "account_ops").select(
        "op_id",
        "amount",
        parity_udf("amount").alias("parity"),
        F.expr("amount_parity(amount)").alias("parity_sql"),
    )


@job
def busy_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations of accounts with at least 50 distinct operations, along with each account's count."""
    raw_ops = read_table(spark, data_dir, "account_ops").select(
        "op_id", "accno", "operation", "amount", "op_time"
    )
    raw_ops = raw_ops.filter(F.col("accno").isNotNull())
    operations = raw_ops.distinct()
    counts = raw_ops.groupBy("accno").agg(
        F.count_distinct("op_id").alias("n_operations")
    )
    busy_accounts = counts.filter(F.col("n_operations") >= BUSY_OPERATIONS_THRESHOLD)
    return lookup_join(operations, busy_accounts, ["accno"], "inner", measure=raw_ops)


@job
def city_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and amounts by the holder's current city and operation type, with city and grand totals.

    Operations are pre-aggregated by holder and type, so even a skewed holder adds at most three rows to the join.
    """
    operations = read_table(spark, data_dir, "account_ops").select(
        "op_id", "holder_id", "operation", "amount"
    )
    holder_totals = (
        recode(operations.distinct(), "operation", OPERATION_TYPES, "type")
        .groupBy(F.col("holder_id").alias("id"), "type")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    )
    cities = get_current_versions(
        read_table(spark, data_dir, "person_dim").drop("name"), ["id"]
    )
    joined = holder_totals.join(cities, "id", "left")
    report = aggregate_subtotals(
        joined, ["city", "type"], n_operations=F.col("n"), amount_sum=F.col("amount")
    )
    return report.withColumnRenamed("type", "op_type")


@job
def daily_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct accounts per posting date. Only a small sketch per date is shuffled."""
    approx_accounts = F.approx_count_distinct("accno", ESTIMATE_RELATIVE_ERROR)
    grouped = read_table(spark, data_dir, "account_ops").groupBy("posted_on")
    return grouped.agg(
        F.count("*").alias("n_rows"), approx_accounts.alias("approx_accounts")
    )


@job
def pay_gap_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each incoming payment and its account's largest payment."""
    raw_payments = _read_payments(spark, data_dir)
    max_amounts = raw_payments.groupBy("accno").agg(F.max("amount").alias("largest"))
    payments = lookup_join(
        raw_payments.distinct(), max_amounts, ["accno"], "inner", measure=raw_payments
    )
    return payments.withColumn("gap_to_max", F.col("largest") - F.col("amount")).drop(
        "largest"
    )


@job
def pay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rounded moving average per account over the previous, current and next incoming payment."""

    def build_moving_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-1, 1)
        return {
            "total": F.sum(F.col("amount").cast(WIDE_INTEGER)).over(frame),
            "n": F.count("amount").over(frame),
        }

    raw_payments = _read_payments(spark, data_dir)
    account_window = SplitWindow(
        raw_payments.distinct(), ["accno"], ["op_time", "op_id"], measure=raw_payments
    )
    payments = account_window.nearby(1, build_moving_aggregates).result()
    return payments.withColumn(
        "moving_avg", rounded_quotient(F.col("total"), F.col("n"))
    ).drop("total", "n")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    is_payment = (F.col("operation") == "credit") & F.col("accno").isNotNull()
    return (
        read_table(spark, data_dir, "account_ops")
        .filter(is_payment)
        .select("op_id", "accno", "op_time", "amount")
    )
