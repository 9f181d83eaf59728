"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks import storage
from pipeworks.session import temporary_settings

ROW = "row"
ROW_KEY = ("id_hash", "text_hash")

# Upstream shuffle files are no longer needed once a table is written.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_NUMBER_BITS = 33


class ScratchDirectory(storage.ManagedFolder):
    """Temporary directory in shared storage for a run's intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, f"{storage.get_shared_folder(spark)}/pipeworks", label)

    def store(self, rows: DataFrame) -> DataFrame:
        return _write_and_read(rows, f"{self.path}/{storage.make_unique_name('step')}")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, where the data persists after the call and survives executor loss."""
    return _write_and_read(rows, storage.new_work_path(rows.sparkSession, "corpus"))


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in one struct alongside ``working_columns`` to avoid name collisions."""
    return rows.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``pack_columns``, keeping the working columns in ``result_columns``. They replace same-named columns."""
    row = F.col(ROW)
    for name in result_columns:
        row = row.withField(name, F.col(name))
    return rows.select(row.alias(ROW)).select(f"{ROW}.*")


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return a composite key of two non-null hash columns that identifies rows by id and text."""
    return dict(
        zip(ROW_KEY, (F.xxhash64(id_column), F.xxhash64(text_column)), strict=True)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passed to Spark in a single call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, f"struct<{schema}>"))
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive zero-based row index sorted by ``order_by``. The rows are range-partitioned and materialized.

    Ties are split by source partition id, so a heavily skewed sort key does not end up in a single task.
    """
    partitioned_df = rows.withColumn(name, F.spark_partition_id()).repartitionByRange(
        *order_by, name
    )
    indexed_df = stored(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(name, _ROW_NUMBER_BITS).cast("int")
    local_index = F.col(name) % (1 << _ROW_NUMBER_BITS)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return indexed_df.withColumn(
        name, F.get(literal_array(list(offsets), "bigint"), partition_id) + local_index
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
