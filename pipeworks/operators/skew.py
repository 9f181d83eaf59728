"""Skew detection: find the keys that have too many rows for a single task.

A shuffle is modelled as equal-sized *splits*, two per shuffle partition. A key with more rows than one split is *hot*.
There cannot be more hot keys than splits, so the collected statistics scale with the cluster, not with the data.

Skew is estimated from a sample. The estimate only affects partitioning, so results are exact regardless.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, VariantType

from pipeworks.session import get_shuffle_partitions

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_SPLIT = 100
MAX_SPLITS = 20_000
# Salts hash to arbitrary partitions, so several small salt buckets balance better than one large one.
SALTS_PER_SPLIT = 4
MAX_BROADCAST_BYTES = 64 << 20

LEFT_SALTS = "_left_salts"
RIGHT_SALTS = "_right_salts"
CUTS = "_cuts"
BEFORE_CUTS = "_before_cuts"
AFTER_CUTS = "_after_cuts"


@dataclass(frozen=True)
class HotKeys:
    """One row per hot key, collected to the driver once so that the whole query plan uses the same keys."""

    table: pa.Table
    schema: StructType

    @classmethod
    def fetch(cls, rows: DataFrame) -> HotKeys:
        hot_keys = cls(rows.limit(MAX_SPLITS).toArrow(), rows.schema)
        log.info("Spreading %d hot values of %s", len(hot_keys), rows.columns[0])
        return hot_keys

    def __len__(self) -> int:
        return self.table.num_rows

    def frame(self, spark: SparkSession) -> DataFrame:
        df = spark.createDataFrame(self.table, self.schema)
        return F.broadcast(df) if self.table.nbytes <= MAX_BROADCAST_BYTES else df


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return a random sample in which ``SAMPLE_ROWS_PER_SPLIT`` rows represent one split."""
    row_count = rows.agg(F.count("*")).scalar()
    return rows.filter(
        F.rand(seed=0) * row_count
        < _get_split_count(rows.sparkSession) * SAMPLE_ROWS_PER_SPLIT
    )


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> HotKeys:
    """Return the hot join keys, with the number of salts each one needs on each side of the join."""
    return _count_salts(keys, sample_for_skew(_union_join_keys(keys, left, right)))


def find_hot_keys_in_sample(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> HotKeys:
    """Like ``find_hot_keys``, for sides derived from one ``sample_for_skew`` result. Avoids decoding the full input."""
    return _count_salts(keys, _union_join_keys(keys, left, right))


def find_range_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], margin: int = 0
) -> HotKeys:
    """For each hot key, return the sorted ``order_by`` values that range-partition its rows into splits.

    With a ``margin``, each boundary also gets a value at least ``margin`` rows before it, and one at least ``margin``
    rows after it unless the key's rows end first. Neither extends past the adjacent boundary.
    """
    stride = max(SAMPLE_ROWS_PER_SPLIT, margin + 1)
    offsets = (
        {CUTS: 0, BEFORE_CUTS: -margin, AFTER_CUTS: margin} if margin else {CUTS: 0}
    )

    def collect_boundaries(offset: int) -> Column:
        position = F.col("_place") - offset
        return F.sort_array(
            F.collect_set(
                F.when((position > 0) & (position % stride == 0), F.struct(*order_by))
            )
        )

    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    grouped = (
        sample_for_skew(rows.select(*keys, *order_by))
        .withColumn("_place", rank)
        .groupBy(*keys)
    )
    boundaries = grouped.agg(
        *(collect_boundaries(offset).alias(name) for name, offset in offsets.items())
    )
    return HotKeys.fetch(boundaries.filter(F.size(CUTS) > 0))


def join_key_metadata(
    rows: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``metadata``, which must have at most one row per key, using null-safe key equality."""
    aliases = {key: f"_fact_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(metadata.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a hash for distributing rows that is deterministic across task retries.

    The hash includes each row's source location so that duplicate rows are spread out too.
    """
    hashable_columns = [
        rows[field.name]
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(_origin(rows), *hashable_columns)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``rows``, based on the source files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` stay within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _origin(rows: DataFrame) -> Column:
    """Return the input partition ID, or the file position for streams, whose partitions may change on restart."""
    if not rows.isStreaming:
        return F.spark_partition_id()
    try:
        file_metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    available_fields = rows.select(file_metadata).schema[0].dataType.names
    return F.struct(
        *(
            file_metadata[name]
            for name in ("file_name", "row_index")
            if name in available_fields
        )
    )


def _get_split_count(spark: SparkSession) -> int:
    return min(2 * get_shuffle_partitions(spark), MAX_SPLITS)


def _union_join_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None
) -> DataFrame:
    left_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    return (
        left_keys
        if right is None
        else left_keys.unionByName(right.select(*keys, F.lit(False).alias("_is_left")))
    )


def _count_salts(keys: Sequence[str], sample: DataFrame) -> HotKeys:
    def estimate_salt_count(side_filter: Column) -> Column:
        num_splits = F.count_if(side_filter) / SAMPLE_ROWS_PER_SPLIT
        return F.when(num_splits > 1, F.ceil(num_splits * SALTS_PER_SPLIT)).otherwise(1)

    left = estimate_salt_count(F.col("_is_left"))
    right = estimate_salt_count(~F.col("_is_left"))
    # Cap the salts for keys that are hot on both sides: once all tasks are used, more salts only add replication.
    scale = F.sqrt(
        F.greatest(
            left * right / (_get_split_count(sample.sparkSession) * SALTS_PER_SPLIT),
            F.lit(1),
        )
    )
    salt_counts = sample.groupBy(*keys).agg(
        F.ceil(left / scale).alias(LEFT_SALTS), F.ceil(right / scale).alias(RIGHT_SALTS)
    )
    return HotKeys.fetch(salt_counts.filter(F.greatest(LEFT_SALTS, RIGHT_SALTS) > 1))
