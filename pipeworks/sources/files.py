"""Readers and writers for file-based datasets, with options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipeworks import storage
from pipeworks.operators.skew import row_hash
from pipeworks.session import get_shuffle_partitions

# Spark ships the Avro file format, but only the spark-avro package registers its short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

_CSV_DIALECT = {"escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
}


def resolve_provider(file_format: str) -> str:
    """Return the Spark data source provider for a format. Unmapped names are returned unchanged."""
    return _PROVIDERS.get(file_format, file_format)


def read_files(
    spark: SparkSession,
    path: str | None,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read a file or folder, or any installed connector if ``path`` is None. ``schema`` is inferred if omitted."""
    return spark.read.load(path, resolve_provider(file_format), schema, **options)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "error",
    files: int | None = None,
    **options,
) -> None:
    """Write ``rows`` to a folder with the save ``mode`` ``append``, ``ignore``, ``overwrite`` or ``error``.

    ``files`` repartitions the rows evenly into that many files, at the cost of a shuffle.
    """
    (rows.repartition(files) if files else rows).write.save(
        path, resolve_provider(file_format), mode, **options
    )


def write_delimited(
    rows: DataFrame, path: str, separator: str = ",", mode: str = "error", **options
) -> None:
    """Write CSV, preserving separators, quotes, line breaks, surrounding whitespace and null vs. empty strings."""
    write_files(
        rows,
        path,
        "csv",
        mode,
        sep=separator,
        **_CSV_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        **options,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    **options,
) -> DataFrame:
    """Read CSV files written by ``write_delimited``."""
    # An unquoted empty field is always null. A nullValue that never occurs in the data preserves quoted empty strings.
    dialect = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return read_files(spark, path, "csv", schema, sep=separator, **dialect, **options)


def read_lines(
    spark: SparkSession, path: str, *, whole_files: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``raw_text`` for each line under ``path``, or for each file with ``whole_files``."""
    text_df = spark.read.text(path, wholetext=whole_files)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_text"),
    )


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``length`` of each data file under ``folders``, without reading file contents."""
    if not folders:
        return spark.range(0).select(
            F.lit("").alias("path"), F.col("id").alias("length")
        )
    return spark.read.load(
        list(folders), "binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def format_sql_file_source(path: str, file_format: str = "parquet") -> str:
    """Format a path for use in a ``FROM`` clause without registering it as a table."""
    return f"{file_format}.`{path.replace('`', '``')}`"


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    max_files_per_partition: int | None = None,
) -> None:
    """Write Hive-style ``column=value`` partitions, avoiding small files.

    By default Spark sizes the files and splits large partitions across tasks. Set ``max_files_per_partition`` to cap
    the file count instead.
    """
    if max_files_per_partition is None:
        repartitioned_df = rows.hint("rebalance", *partition_cols)
    else:
        salted_df = rows.withColumn(
            "_file", F.pmod(row_hash(rows), F.lit(max_files_per_partition))
        )
        num_tasks = max(
            get_shuffle_partitions(rows.sparkSession), max_files_per_partition
        )
        repartitioned_df = salted_df.repartitionById(
            num_tasks,
            (F.pmod(F.hash(*partition_cols), F.lit(num_tasks)) + F.col("_file")).cast(
                "int"
            ),
        )
    repartitioned_df.drop("_file").write.partitionBy(*partition_cols).save(
        path, resolve_provider(file_format)
    )
    if not any("=" in name for name in storage.list_names(rows.sparkSession, path)):
        # Empty input creates no partitions. Write an empty file so readers can still infer the schema.
        write_files(rows, path, file_format, "append")


def write_split_by_label(rows: DataFrame, path: str, label_col: str) -> DataFrame:
    """Write each label's rows to ``<path>/<label_col>=<value>`` in a single pass without a shuffle.

    Returns all partitions, read back from storage.
    """
    rows.write.partitionBy(label_col).parquet(path)
    return read_files(rows.sparkSession, path, schema=rows.schema).select(*rows.columns)


def store(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``rows`` to a new folder and read them back."""
    if file_format == "csv":
        write_delimited(rows, path)
        return read_delimited(rows.sparkSession, path, rows.schema)
    write_files(rows, path, file_format, **_MICROSECOND_TIMESTAMP_OPTIONS)
    return read_files(rows.sparkSession, path, file_format, rows.schema)
