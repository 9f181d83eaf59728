"""Run user-defined Python functions on the cluster. Rows are passed incrementally as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

import pipeworks

Batches = Iterator[pa.RecordBatch]
# Combines two equal-length tables row by row and returns the resulting value columns.
Combiner = Callable[[pa.Table, pa.Table], Mapping[str, pa.Array | pa.ChunkedArray]]

FOLD_ROWS = 200_000
FLAT_MAP_BYTES = 1 << 20

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(pipeworks)


def create_udf(
    function: Callable, result_type: DataType | str, *, vectorized: bool = True
) -> Callable[..., Column]:
    """Wrap a Python function as a UDF. It takes and returns Arrow arrays if ``vectorized``, otherwise scalars."""
    if vectorized:
        return F.arrow_udf(function, result_type)
    return F.udf(function, result_type, useArrow=True)


def register_udf(
    spark: SparkSession,
    name: str,
    function: Callable,
    result_type: DataType | str,
    *,
    vectorized: bool = True,
) -> Callable[..., Column]:
    """Create a UDF with ``create_udf`` and register it as the SQL function ``name`` in the session."""
    udf = create_udf(function, result_type, vectorized=vectorized)
    spark.udf.register(name, udf)
    return udf


def map_partitions_with_index(
    rows: DataFrame,
    function: Callable[[int, Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Call ``function`` once per partition with the partition index and batches. It may yield any number of rows."""
    return rows.mapInArrow(
        lambda batches: function(TaskContext.get().partitionId(), batches), schema
    )


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    combine: Combiner,
    *,
    flat_map: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Reduce rows by key, or globally if ``keys`` is empty, with an associative and commutative function.

    Each task does a map-side combine, so only partial aggregates are shuffled and hot keys do not cause skew.
    ``flat_map`` transforms the input into the rows to reduce, which must match ``schema``. It runs in the same worker
    as the map-side combine, so its output, however large, is never transferred between Python and the JVM.
    """
    keys, schema = list(keys), schema or rows.schema

    def reduce_map_side(batches: Batches) -> Batches:
        acc = None
        for chunk in _coalesce_batches(
            map(flat_map, _split_batches(batches)) if flat_map else batches
        ):
            acc = _reduce_table(
                chunk if acc is None else pa.concat_tables([acc, chunk]), keys, combine
            )
            if acc.num_rows > FOLD_ROWS // 2:
                yield from acc.to_batches()
                acc = None
        if acc is not None:
            yield from acc.to_batches()

    def reduce_sorted(batches: Batches) -> Batches:
        pending = None
        for chunk in _coalesce_batches(batches):
            reduced = _reduce_table(
                chunk if pending is None else pa.concat_tables([pending, chunk]),
                keys,
                combine,
            )
            yield from reduced.slice(0, reduced.num_rows - 1).to_batches()
            pending = reduced.slice(reduced.num_rows - 1)
        if pending is not None:
            yield from pending.to_batches()

    partial_aggs = rows.mapInArrow(reduce_map_side, schema)
    shuffled = (
        partial_aggs.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else partial_aggs.repartition(1)
    )
    return shuffled.mapInArrow(reduce_sorted, schema)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * FLAT_MAP_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= FOLD_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _reduce_table(table: pa.Table, keys: list[str], combine: Combiner) -> pa.Table:
    """Reduce to one row per key, in order of first appearance. Each pass combines rows pairwise, halving each group."""
    group_ids = _factorize_keys(table, keys)
    results, result_group_ids = [], []
    while True:
        order = np.argsort(group_ids, kind="stable")
        group_ids, counts = group_ids[order], np.bincount(group_ids)
        group_size = counts[group_ids]
        position = np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids]
        results.append(table.take(order[group_size == 1]))
        result_group_ids.append(group_ids[group_size == 1])
        right_indices = np.flatnonzero(position & 1)
        if not len(right_indices):
            return pa.concat_tables(results).take(
                np.argsort(np.concatenate(result_group_ids))
            )
        left, right = table.take(order[right_indices - 1]), table.take(
            order[right_indices]
        )
        combined = pa.table(
            {**{key: left[key] for key in keys}, **combine(left, right)},
            schema=table.schema,
        )
        is_unpaired = (
            (group_size > 1) & (group_size & 1 == 1) & (position == group_size - 1)
        )
        table = pa.concat_tables(
            [combined, table.take(order[is_unpaired])]
        ).combine_chunks()
        group_ids = np.concatenate([group_ids[right_indices], group_ids[is_unpaired]])


def _factorize_keys(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Return a zero-based group ID for each row, numbering distinct keys in order of first appearance."""

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            pc.dictionary_encode(values, null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    group_ids = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        group_ids = factorize(
            pa.array(
                group_ids * table.num_rows + factorize(table[key].combine_chunks())
            )
        )
    # Downcast because NumPy sorts narrow integer types in linear time.
    return group_ids.astype(np.min_scalar_type(group_ids.max()))
