"""Joins and aggregations over the large order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.operators.joins import lookup_join, salted_join
from pipeworks.operators.reshape import pivot
from pipeworks.plans import job
from pipeworks.sources.catalog import (
    estimate_bucket_count,
    create_work_database,
    save_bucketed,
)
from pipeworks.sources.tables import read_table


@job
def revenue_by_nation_and_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count and discounted revenue by supplier nation and order priority.

    Line items are projected to two join keys and revenue before joining. Nation names are joined after aggregation.
    """
    line_items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"),
        F.col("l_suppkey").alias("s_suppkey"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )
    suppliers = read_table(spark, data_dir, "supplier").select(
        "s_suppkey", F.col("s_nationkey").alias("n_nationkey")
    )
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderpriority"
    )

    items_with_nation = lookup_join(line_items, suppliers, ["s_suppkey"], "inner").drop(
        "s_suppkey"
    )
    totals = (
        lookup_join(
            items_with_nation, orders, ["o_orderkey"], "inner", measure=line_items
        )
        .groupBy("n_nationkey", "o_orderpriority")
        .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
    )
    grouped = totals.join(read_table(spark, data_dir, "nation"), "n_nationkey").groupBy(
        "n_name", "o_orderpriority"
    )
    return grouped.agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")
    )


@job
def bucketed_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket customers and orders by customer key, then aggregate each customer's orders without a shuffle."""
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    database = create_work_database(spark, "sales")
    num_buckets = estimate_bucket_count(customers, orders)
    save_bucketed(customers, f"{database}.customer", "c_custkey", num_buckets)
    save_bucketed(orders, f"{database}.orders", "o_custkey", num_buckets)

    order_date = F.col("o_orderdate").cast("date")
    order_stats = (
        spark.table(f"{database}.orders")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.count("*").alias("n_orders"),
            F.min(order_date).alias("first_order"),
            F.max(order_date).alias("last_order"),
        )
    )
    customer_names = spark.table(f"{database}.customer").select("c_custkey", "c_name")
    return customer_names.join(order_stats, "c_custkey", "left").fillna({"n_orders": 0})


@job
def shipping_delay_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count and the mean and maximum days from order to shipment, by order priority.

    There are far fewer orders than line items, so a shuffle hash join builds on orders and avoids sorting either side.
    """
    line_items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"), "l_shipdate"
    )
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderdate", "o_orderpriority"
    )
    delay_days = F.date_diff("l_shipdate", "o_orderdate")
    return (
        salted_join(line_items, orders, ["o_orderkey"], strategy="shuffle_hash")
        .groupBy("o_orderpriority")
        .agg(
            F.count("*").alias("n_lines"),
            F.avg(delay_days).alias("mean_days"),
            F.max(delay_days).alias("max_days"),
        )
    )


@job
def order_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order value per year, pivoted by order status."""
    orders = read_table(spark, data_dir, "orders").withColumn(
        "order_year", F.year("o_orderdate")
    )
    return pivot(
        orders.filter(F.isnotnull("o_orderstatus")),
        ["order_year"],
        ["o_orderstatus"],
        "o_totalprice",
        F.sum,
    )
