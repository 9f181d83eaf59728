"""Helpers for managed, external and bucketed tables in the session catalog."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipeworks import storage
from pipeworks.operators.skew import estimated_bytes
from pipeworks.session import core_count

BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 100_000


def create_work_database(spark: SparkSession, label: str) -> str:
    """Create a per-run database in the shared work directory and return its name."""
    database_name = storage.make_unique_name(label)
    spark.sql(
        f"CREATE DATABASE {database_name} LOCATION {_quote_sql_string(storage.new_work_path(spark, label))}"
    )
    return database_name


def save_managed(df: DataFrame, name: str) -> None:
    """Save a DataFrame as a managed table. Do nothing if the table already exists."""
    df.write.saveAsTable(name, format="parquet", mode="ignore")


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register existing Parquet files as an external table. Repeated calls discover newly added partitions."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def overwrite_from_query(spark: SparkSession, name: str, query: str) -> None:
    """Overwrite a table with the result of a query, matching columns by name."""
    spark.sql(f"INSERT OVERWRITE TABLE {name} BY NAME {query}")


def estimate_bucket_count(*dfs: DataFrame) -> int:
    """Estimate a bucket count from the largest DataFrame: at least one per core, capped at ``MAX_BUCKETS``."""
    buckets_by_size = math.ceil(max(map(estimated_bytes, dfs)) / BUCKET_BYTES)
    return min(max(buckets_by_size, core_count(dfs[0].sparkSession)), MAX_BUCKETS)


def save_bucketed(df: DataFrame, name: str, key: str, num_buckets: int) -> None:
    """Save a new table bucketed and sorted by ``key``, so joins and aggregations on that key avoid a shuffle.

    Rows are first repartitioned by bucket to produce one file per bucket, though Spark splits oversized partitions.
    A bucketed scan uses one task per bucket. To read a skewed bucket in even splits instead, at the cost of a shuffle,
    set ``spark.sql.sources.bucketing.enabled`` to false for that query.
    """
    df.hint("rebalance", num_buckets, key).write.bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(name, format="parquet")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
