"""Backfill a streaming job from stored data.

Which rows a watermark drops depends on micro-batch boundaries. ``replay`` feeds stored rows in their original
batches, so the job produces the same result as a live run. A job whose result does not depend on batch boundaries
can stream the stored files directly with ``drain``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pipeworks import storage
from pipeworks.functions.numbers import floor_quotient
from pipeworks.operators.skew import estimated_bytes
from pipeworks.session import core_count
from pipeworks.streaming.runs import RunConfig, QueryStarter, await_batch
from pipeworks.streaming.sinks import append_to_folder
from pipeworks.streaming.sources import BATCH_BYTES_PER_CORE

_BATCH_COLUMN = "_delivery"


class ReplayResult(NamedTuple):
    """The output path, stopped query and per-batch progress of a replayed job."""

    output: str
    query: StreamingQuery
    progress: dict[int, StreamingQueryProgress]


def drain(start_query: QueryStarter, stream_df: DataFrame) -> str:
    """Process all available input from a fresh checkpoint and return the output path."""
    work_dir = storage.new_work_path(stream_df.sparkSession, "stream")
    start_query(
        stream_df, f"{work_dir}/output", RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return f"{work_dir}/output"


def replay(
    start_query: QueryStarter,
    df: DataFrame,
    batch_col: Column,
    *,
    release_held_rows: bool = False,
) -> ReplayResult:
    """Feed ``df`` to a job as one micro-batch per integer value of ``batch_col``, in ascending order.

    ``release_held_rows`` appends an empty batch so the final watermark emits closed windows and unmatched rows.
    The query stays active throughout and never sees a partial batch.
    """
    spark = df.sparkSession
    work_dir = storage.new_work_path(spark, "replay")
    landing_dir, committed_dir, output_dir = (
        f"{work_dir}/{name}" for name in ("landing", "whole", "output")
    )
    batch_paths = _stage_batches(
        df, batch_col, f"{work_dir}/staged", end_with_empty=release_held_rows
    )

    storage.make_folder(spark, landing_dir)
    landing_df = spark.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    is_atomic = storage.moves_folders_atomically(spark, work_dir)
    run = RunConfig(f"{work_dir}/checkpoint", "0 seconds", idle_batches=False)
    query = None
    progress = {}
    try:
        for batch_id, (batch_number, path) in enumerate(batch_paths.items()):
            storage.move(spark, path, f"{landing_dir}/{batch_id}")
            if not is_atomic:
                # Object stores move files one at a time, so forward them through a file sink, which commits atomically.
                append_to_folder(
                    landing_df, committed_dir, RunConfig(f"{work_dir}/forwarding")
                ).awaitTermination()
            if query is None:
                query = start_query(
                    (
                        landing_df
                        if is_atomic
                        else spark.readStream.schema(df.schema).parquet(committed_dir)
                    ),
                    output_dir,
                    run,
                )
            batch_progress = await_batch(query, batch_id)
            if batch_number is not None:
                progress[batch_number] = batch_progress
    finally:
        if query is not None:
            query.stop()
    return ReplayResult(output_dir, query, progress)


def assign_batches_by_time(df: DataFrame, time_col: str) -> Column:
    """Return a batch number column that splits the time range into two or more equal, roughly batch-sized intervals."""
    micros = F.unix_micros(time_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return F.lit(0)
    num_batches = max(
        2,
        math.ceil(
            estimated_bytes(df) / (core_count(df.sparkSession) * BATCH_BYTES_PER_CORE)
        ),
    )
    return floor_quotient(
        micros - min_micros, (max_micros - min_micros) // num_batches + 1
    )


def _stage_batches(
    df: DataFrame, batch_col: Column, staging_dir: str, end_with_empty: bool
) -> dict[int | None, str]:
    """Write one partition per batch and return the paths in order. Add an empty batch if requested or none exist."""
    df.withColumn(_BATCH_COLUMN, batch_col).hint(
        "rebalance", _BATCH_COLUMN
    ).write.partitionBy(_BATCH_COLUMN).parquet(staging_dir)
    prefix = f"{_BATCH_COLUMN}="
    names = storage.list_names(df.sparkSession, staging_dir)
    batch_numbers = sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
    batch_paths = {
        batch_number: f"{staging_dir}/{prefix}{batch_number}"
        for batch_number in batch_numbers
    }
    if end_with_empty or not batch_paths:
        batch_paths[None] = f"{staging_dir}/empty"
        df.filter(F.lit(False)).write.parquet(batch_paths[None])
    return batch_paths
