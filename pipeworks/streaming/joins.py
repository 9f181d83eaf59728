"""Stream-static and stream-stream joins. The latter drop rows at or before the minimum of the two watermarks.

Adaptive query execution does not apply to streams, and a key's state stays in its original partition, so hot keys
must be salted in the query plan. ``find_hot_keys`` identifies them, typically from a backlog. Stream-stream joins call
it only on the first start and save the result with the checkpoint, because the state partitioning depends on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from pipeworks import storage
from pipeworks.operators.joins import (
    LEFT_TAG,
    RIGHT_TAG,
    TimeBand,
    interval_join,
    lookup_join,
    get_right_key_aliases,
    salted_join,
    resolve_unmatched,
    partial_interval_join,
)
from pipeworks.operators.skew import HotKeys, fits_broadcast, row_hash
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import commit_batches
from pipeworks.streaming.sources import stream_files
from pipeworks.streaming.watermarks import restore_event_times, with_watermark

HotKeyFinder = Callable[[], HotKeys]


class EventTimeStream(NamedTuple):
    """A streaming DataFrame with its event-time column and watermark delay."""

    rows: DataFrame
    time: str
    lateness: str


def join_stream_to_table(
    stream_df: DataFrame,
    static_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    find_hot_keys: HotKeyFinder,
) -> DataFrame:
    """Apply a stateless ``inner`` or ``left`` stream-static join, keeping late rows. A small table is broadcast."""
    if fits_broadcast(static_df):
        return lookup_join(stream_df, static_df, join_keys, how)
    return salted_join(stream_df, static_df, join_keys, how, hot=find_hot_keys())


def join_streams(
    left: EventTimeStream,
    right: EventTimeStream,
    join_keys: Sequence[str],
    run_config: RunConfig,
    find_hot_keys: HotKeyFinder,
    time_band: TimeBand | None = None,
) -> DataFrame:
    """Inner join two streams. State is evicted only with a ``time_band``, once rows can no longer match."""
    hot_keys = _load_or_save_hot_keys(left.rows.sparkSession, run_config, find_hot_keys)
    watermarked_dfs = _apply_watermarks(left, right, join_keys, run_config)
    joined_df = (
        interval_join(*watermarked_dfs, join_keys, time_band, hot=hot_keys)
        if time_band
        else salted_join(*watermarked_dfs, join_keys, hot=hot_keys)
    )
    return restore_event_times(joined_df, left.time, right.time)


def append_outer_join(
    left: EventTimeStream,
    right: EventTimeStream,
    join_keys: Sequence[str],
    time_band: TimeBand,
    how: str,
    table: VersionedTable,
    run_config: RunConfig,
    find_hot_keys: HotKeyFinder,
) -> StreamingQuery:
    """Append an outer interval join to ``table``, emitting each unmatched row once the watermark passes its interval.

    All replicas of a row share its event time, so they expire in the same batch and can be reconciled there.
    """
    hot_keys = _load_or_save_hot_keys(left.rows.sparkSession, run_config, find_hot_keys)
    joined_df = partial_interval_join(
        *_apply_watermarks(left, right, join_keys, run_config),
        join_keys,
        time_band,
        how,
        hot_keys,
    )

    def append_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        table.append(resolve_unmatched(batch_df, how, read_once=True), metadata)

    return commit_batches(
        restore_event_times(joined_df, left.time, right.time),
        table,
        append_batch,
        run_config,
    )


def _apply_watermarks(
    left: EventTimeStream,
    right: EventTimeStream,
    join_keys: Sequence[str],
    run_config: RunConfig,
) -> list[DataFrame]:
    """Return both streams with watermarks that are preserved across restarts.

    Spark checkpoints only the minimum watermark, losing the other side's progress. However, each side's latest row is
    still in the join's state store. On restart, that row is replayed to advance the watermark and then filtered out
    before the join.
    """
    spark = left.rows.sparkSession
    is_restart = any(
        name.isdigit()
        for name in storage.list_names(spark, f"{run_config.checkpoint}/commits")
    )

    def restore_watermark(
        stream: EventTimeStream,
        join_side: str,
        tag_col: str,
        state_key_cols: Iterable[str],
    ) -> DataFrame:
        folder = f"{run_config.checkpoint}/latest-{join_side}"
        event_time_micros = F.unix_micros(stream.time).alias(stream.time)
        if is_restart:
            state_df = spark.read.load(
                run_config.checkpoint, "statestore", joinSide=join_side
            ).select("value.*")
            latest_df = restore_event_times(
                state_df.orderBy(F.desc(stream.time)).limit(1), stream.time
            )
            latest_df.select(*state_key_cols, event_time_micros).toDF(
                *join_keys, stream.time
            ).write.json(folder, "append")
        elif not storage.exists(spark, folder):
            # The first batch determines the nullability of the state schema, so it must read this folder too.
            storage.publish(spark, f"{folder}/none.json", b"\n")
        replay_df = stream_files(
            spark,
            folder,
            "json",
            stream.rows.select(*join_keys, event_time_micros).schema,
        )
        replay_df = replay_df.withColumn(stream.time, F.timestamp_micros(stream.time))
        combined_df = stream.rows.withColumn(
            tag_col, row_hash(stream.rows)
        ).unionByName(replay_df, allowMissingColumns=True)
        # Reference the event-time column so Spark does not push this filter down below the watermark.
        is_source_row = F.isnotnull(F.when(F.isnotnull(tag_col), F.col(stream.time)))
        return with_watermark(combined_df, stream.time, stream.lateness).where(
            is_source_row
        )

    return [
        restore_watermark(left, "left", LEFT_TAG, join_keys),
        restore_watermark(
            right, "right", RIGHT_TAG, get_right_key_aliases(join_keys).values()
        ),
    ]


def _load_or_save_hot_keys(
    spark: SparkSession, run_config: RunConfig, find_hot_keys: HotKeyFinder
) -> HotKeys:
    path = f"{run_config.checkpoint}/hot-keys.arrow"
    if not storage.exists(spark, path):
        table = find_hot_keys().table
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, table.schema) as writer:
            writer.write_table(table)
        storage.publish(spark, path, buffer.getvalue().to_pybytes())
    table = pa.ipc.open_stream(storage.read_bytes(spark, path)).read_all()
    return HotKeys(table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True))
