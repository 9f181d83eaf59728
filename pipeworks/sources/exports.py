"""Exports for consumers outside Spark: a single named file or globally sorted text files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipeworks import storage
from pipeworks.sources.files import write_delimited

# Spark pads part file numbers to five digits. Beyond that, file name order no longer matches partition order.
MAX_ORDERED_FILES = 100_000


def export_single_csv(
    df: DataFrame,
    output_dir: str,
    prefix: str,
    run_time: datetime,
    header: bool = False,
) -> str:
    """Export a small DataFrame to a single file, ``<output_dir>/<prefix>-yyyyMMdd-HHmmss.csv``, and return its path.

    The DataFrame is computed in parallel; only the final write runs in one task. The file is published atomically.
    """
    spark = df.sparkSession
    target_path = f"{output_dir}/{prefix}-{run_time:%Y%m%d-%H%M%S}.csv"
    with storage.ManagedFolder(spark, output_dir, "_export") as staging_dir:
        write_delimited(
            df.repartition(1),
            staging_dir.path,
            mode="append",
            header=header,
            maxRecordsPerFile=0,
        )
        file_names = storage.list_names(spark, staging_dir.path)
        part_files = [name for name in file_names if name.startswith("part-")]
        if "_SUCCESS" not in file_names or len(part_files) != 1:
            raise OSError(
                f"The write for {target_path} did not complete; nothing was published"
            )
        storage.move(spark, f"{staging_dir.path}/{part_files[0]}", target_path)
    return target_path


def export_ordered_lines(
    df: DataFrame, path: str, order_by: Sequence[str], line: Column, files: int
) -> None:
    """Write one ``line`` per row to at most ``files`` text files, sorted by ``order_by`` across files in name order."""
    if not 0 < files <= MAX_ORDERED_FILES:
        raise ValueError(
            f"The number of files must lie between 1 and {MAX_ORDERED_FILES}"
        )
    # Add the input partition ID to the range key so that a skewed sort key can be split across partitions.
    lines = df.select(
        *order_by, F.spark_partition_id().alias("_origin"), line.alias("_line")
    )
    sorted_df = lines.repartitionByRange(
        files, *order_by, "_origin"
    ).sortWithinPartitions(*order_by)
    sorted_df.select("_line").write.option("maxRecordsPerFile", 0).text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` in a directory with ``line_no``, its 1-based position across all files in name order.

    Lines are numbered per file in parallel. Only the cumulative sum of per-file counts runs in a single partition.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    running_count = F.sum("count").over(Window.orderBy("file_name"))
    offsets = (
        lines.groupBy("file_name")
        .count()
        .select("file_name", (running_count - F.col("count")).alias("offset"))
    )

    file_window = Window.partitionBy("file_name").orderBy("file_block_start", "read_no")
    numbered_df = lines.withColumn("read_no", F.monotonically_increasing_id())
    numbered_df = numbered_df.withColumn(
        "in_file", F.row_number().over(file_window)
    ).join(offsets, "file_name")
    return numbered_df.select(
        (F.col("offset") + F.col("in_file")).alias("line_no"),
        F.col("value").alias("line"),
    )
