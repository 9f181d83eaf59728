"""Streaming sinks with exactly-once semantics across query restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pipeworks.sources.files import resolve_provider
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.streaming.runs import RunConfig

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def append_to_folder(
    rows: DataFrame, path: str, run: RunConfig, file_format: str = "parquet"
) -> StreamingQuery:
    """Append finalized rows to a file sink. Spark readers see only the files of committed batches."""
    return run.start(
        rows.sparkSession,
        rows.writeStream.format(resolve_provider(file_format)).option("path", path),
    )


def upsert_into(rows: DataFrame, table: KeyedTable, run: RunConfig) -> StreamingQuery:
    """Upsert a streaming aggregate into a table with the same keys, writing only the groups each batch updates."""
    return commit_batches(rows, table.versions, table.upsert, run, "update")


def overwrite_table(
    rows: DataFrame, table: VersionedTable, run: RunConfig
) -> StreamingQuery:
    """Write the complete aggregate as a new table version after each batch."""
    return commit_batches(rows, table, table.overwrite, run, "complete")


def commit_batches(
    rows: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each batch to ``write_batch``, which must finish by committing to ``table`` with the given metadata.

    The commit metadata maps the query ID to the batch ID, so a batch that Spark retries is detected and skipped.
    Versions written by the run are vacuumed once they have been superseded for longer than ``run.retention``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {
            batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            ): batch_id
        }
        if is_committed(table, metadata):
            discard_batch(batch_df)
            return
        write_batch(batch_df, metadata)
        if table.newest():
            table.vacuum(run.retention)

    return write_batches(rows, process_batch, run, output_mode)


def write_batches(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Use a batch writer, such as a key-value store connector, as a sink. The writer must be idempotent."""
    return run.start(
        rows.sparkSession,
        rows.writeStream.outputMode(output_mode).foreachBatch(write_batch),
    )


def discard_batch(batch_df: DataFrame) -> None:
    """Evaluate a batch without storing it. Stateful operators commit state only if their output is fully consumed."""
    batch_df.write.format("noop").mode("append").save()


def is_committed(table: VersionedTable, metadata: CommitMetadata) -> bool:
    """Return whether the batch identified by ``metadata`` has already been committed to the table."""
    latest = table.newest()
    return latest is not None and all(
        latest.marks.get(query_id, -1) >= batch_id
        for query_id, batch_id in metadata.items()
    )
