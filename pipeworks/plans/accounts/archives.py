"""Account log exports: incremental loads, daily partitioned archives, sorted text and format conversion."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.functions.text import to_delimited_line
from pipeworks.operators.aggregates import fingerprint
from pipeworks.operators.sets import labelled_union
from pipeworks.operators.skew import estimated_bytes
from pipeworks.plans import job
from pipeworks.session import core_count
from pipeworks.sources.exports import (
    MAX_ORDERED_FILES,
    export_ordered_lines,
    read_numbered_lines,
)
from pipeworks.sources.files import format_sql_file_source, store, write_partitioned
from pipeworks.sources.loads import load_increment
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import VersionedTable
from pipeworks.storage import new_work_path

# The inclusive posting date cutoff for each scheduled load.
LOAD_CUTOFF_DATES = (date(2024, 2, 15), date(2024, 2, 29), None)
SOURCE_BYTES_PER_TEXT_FILE = 128 << 20
EXCHANGE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


@job
def account_ops_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log in three incremental loads, using the target's maximum ``op_id`` as the high-water mark."""
    operations = read_table(spark, data_dir, "account_ops")
    target = VersionedTable(spark, new_work_path(spark, "account_ops_copy"))
    for load_no, cutoff_date in enumerate(LOAD_CUTOFF_DATES, start=1):
        posted_ops = (
            operations.filter(F.col("posted_on") <= cutoff_date)
            if cutoff_date
            else operations
        )
        load_increment(
            posted_ops.withColumn("load_no", F.lit(load_no)), target, "op_id"
        )
    return target.read()


@job
def account_ops_partitioned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log as ORC partitioned by posting date, then query the files directly for a daily summary."""
    archive_path = new_work_path(spark, "account_ops_archive")
    write_partitioned(
        read_table(spark, data_dir, "account_ops"), archive_path, ["posted_on"], "orc"
    )
    return spark.sql(f"""
        SELECT posted_on, count(*) AS n_rows, count(DISTINCT op_id) AS n_operations,
               count(DISTINCT accno) AS n_accounts, sum(amount) AS amount_sum, max(op_time) AS last_op_time
        FROM {format_sql_file_source(archive_path, "orc")}
        GROUP BY posted_on
        """)


@job
def account_ops_sorted_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as text files globally sorted by account and time, then read them back with line numbers."""
    operations = read_table(spark, data_dir, "account_ops")
    output_dir = new_work_path(spark, "account_ops_text")
    num_files = max(
        math.ceil(estimated_bytes(operations) / SOURCE_BYTES_PER_TEXT_FILE),
        core_count(spark),
    )
    line = to_delimited_line(map(F.col, ("op_id", "accno", "operation", "amount")), "|")
    export_ordered_lines(
        operations,
        output_dir,
        ["accno", "op_time", "op_id"],
        line,
        min(num_files, MAX_ORDERED_FILES),
    )
    return read_numbered_lines(spark, output_dir)


@job
def account_ops_format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the log through each exchange format and report its row count and whether the checksum matches."""
    df = read_table(spark, data_dir, "account_ops")
    output_dir = new_work_path(spark, "account_ops_formats")
    source_checksum = df.agg(fingerprint(df.columns)).first()[0]
    metrics = F.count("*").alias("n_rows"), fingerprint(df.columns).eqNullSafe(
        source_checksum
    ).alias("intact")
    metrics_by_format = {
        fmt: store(df, f"{output_dir}/{fmt}", fmt).agg(*metrics)
        for fmt in EXCHANGE_FORMATS
    }
    return labelled_union("file_format", metrics_by_format)
