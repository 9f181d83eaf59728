"""Streaming sessionization, running totals and deduplication for incrementally maintained tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.aggregates import alias_columns
from pipeworks.operators.skew import row_hash
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.storage import cached
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import (
    commit_batches,
    discard_batch,
    is_committed,
    overwrite_table,
)

_CURRENT_DAY = "current_day"
_DEDUP_SALT_BUCKETS = 256
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def maintain_sessions(
    stream_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    time_col: str,
    gap: str,
    run_config: RunConfig,
    **aggregates: Column,
) -> StreamingQuery:
    """Maintain per-key session windows of rows at most ``gap`` apart. A late row may extend a session or merge two.

    Sessions are merged within each partition before the shuffle, so a hot key sends few rows to its state partition.
    """
    sessions_df = stream_df.groupBy(*keys, F.session_window(time_col, gap)).agg(
        *alias_columns(aggregates)
    )
    bounds = alias_columns(
        {
            "session_start": F.col("session_window.start"),
            "session_end": F.col("session_window.end"),
        }
    )
    run_config = replace(
        run_config, settings={**_MERGE_BEFORE_SHUFFLE, **run_config.settings}
    )
    return overwrite_table(
        sessions_df.select(*keys, *bounds, *aggregates), table, run_config
    )


def maintain_trailing_totals(
    amounts_df: DataFrame, table: KeyedTable, window_days: int, run_config: RunConfig
) -> StreamingQuery:
    """Maintain each key's ``total`` of ``amount`` over a trailing window, with its latest ``day`` as ``last_day``.

    The current day is the latest seen across all keys. The table is the job's state: each row holds the total and up
    to ``window_days`` daily sums. A batch that does not advance the current day upserts only its own keys. A batch that
    does rewrites the whole table, dropping expired sums and any keys that have none left.
    """
    keys = table.keys

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "day").agg(F.sum("amount").alias("amount"))

    def compute_totals(df: DataFrame) -> DataFrame:
        grouped = sum_by_day(df.repartition(*keys)).groupBy(*keys)
        return grouped.agg(
            F.sum("amount").alias("total"),
            F.max("day").alias("last_day"),
            F.collect_list(F.struct("day", "amount")).alias("days"),
        )

    def merge_daily_sums(batch_sums_df: DataFrame, metadata: CommitMetadata) -> None:
        stored_day = table.versions.mark(_CURRENT_DAY)
        batch_max_day = batch_sums_df.agg(F.max(F.unix_date("day"))).first()[0]
        is_new_day = batch_max_day is not None and (
            stored_day is None or batch_max_day > stored_day
        )
        current_day = batch_max_day if is_new_day else stored_day
        sums_df = batch_sums_df
        if table.exists():
            stored_df = table.read(only=None if is_new_day else batch_sums_df)
            sums_df = stored_df.select(*keys, F.inline("days")).unionByName(
                batch_sums_df
            )
        updated_df = compute_totals(
            sums_df.filter(F.lit(current_day) - F.unix_date("day") < window_days)
        )
        if is_new_day:
            table.versions.overwrite(
                updated_df, {**metadata, _CURRENT_DAY: current_day}
            )
        else:
            table.upsert(updated_df, metadata)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(sum_by_day(batch_df)) as batch_sums_df:
            merge_daily_sums(batch_sums_df, metadata)

    return commit_batches(
        amounts_df.select(*keys, "day", "amount").dropna(),
        table.versions,
        process_batch,
        run_config,
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, from the first batch containing it. A watermarked column in ``keys`` bounds the state.

    Rows are first deduplicated within salt buckets, so a producer that keeps resending a row cannot overload a task.
    """
    salted_df = stream_df.withColumn(
        "_share", F.pmod(row_hash(stream_df), F.lit(_DEDUP_SALT_BUCKETS))
    )
    return (
        salted_df.dropDuplicates([*keys, "_share"])
        .drop("_share")
        .dropDuplicates(list(keys))
    )


def append_and_count(
    stream_df: DataFrame,
    log_table: VersionedTable,
    counts_table: VersionedTable,
    group_cols: Sequence[str],
    run_config: RunConfig,
) -> StreamingQuery:
    """Append a stream to ``log_table`` and maintain a running row count ``n`` per group in ``counts_table``."""

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        if is_committed(log_table, metadata):
            discard_batch(batch_df)
        else:
            log_table.append(batch_df, metadata)
        increments_df = log_table.read_written([log_table.commit()]).select(
            *group_cols, F.lit(1).cast("bigint").alias("n")
        )
        combined_df = (
            increments_df.unionByName(counts_table.read())
            if counts_table.newest()
            else increments_df
        )
        counts_table.overwrite(
            combined_df.groupBy(*group_cols).agg(F.sum("n").alias("n")), metadata
        )

    return commit_batches(stream_df, counts_table, process_batch, run_config)
