"""Start, await and stop streaming queries."""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pipeworks import storage
from pipeworks.session import (
    SHUFFLE_PARTITIONS,
    core_count,
    is_local,
    temporary_settings,
)

_POLL_SECONDS = 0.05
# Prevents one thread from saving and later restoring another thread's temporary settings.
_QUERY_START_LOCK = threading.Lock()

# By default Spark drops late rows using the previous batch's watermark, so results depend on whether a no-data
# batch happened to run. With one stateful operator per query, the watermark covers all earlier batches.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# RocksDB keeps state off-heap and lets it exceed memory. Changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns a shell process for every rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint and trigger configuration for a streaming query. A restart resumes from the checkpoint.

    Without an ``interval`` the query processes the available input and stops. With one, such as ``1 minute``, it
    triggers a batch at that interval; ``0 seconds`` runs batches back to back. ``continuous`` enables continuous
    processing, with a checkpoint every ``interval``. ``idle_batches`` enables no-data micro-batches, so a watermark
    can emit rows without new input. ``settings`` are Spark settings for this query only. A sink that writes a
    versioned table vacuums the versions it wrote once they have been superseded for longer than ``retention``, which
    should exceed the duration of the slowest read.
    """

    checkpoint: str
    interval: str | None = None
    continuous: bool = False
    idle_batches: bool = True
    name: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    retention: timedelta = timedelta(hours=1)

    def branch(self, name: str) -> RunConfig:
        """Derive a config with its own name and checkpoint for one query of a multi-query application."""
        return replace(
            self,
            checkpoint=f"{self.checkpoint}/{name}",
            name=f"{self.name}_{name}" if self.name else name,
        )

    def trigger(self) -> dict:
        if self.continuous:
            return {"continuous": self.interval or "1 second"}
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with its own copy of the session settings, leaving the session unchanged."""
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(
            **self.trigger()
        )
        with _QUERY_START_LOCK, temporary_settings(spark, self._settings(spark)):
            return writer.start(queryName=self.name)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults = _ROCKSDB_STATE_SETTINGS | (
            _LOCAL_CHECKPOINT_SETTINGS
            if storage.is_on_local_disk(spark, self.checkpoint)
            else {}
        )
        return {
            **{
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            },
            **_SINGLE_WATERMARK_SETTINGS,
            SHUFFLE_PARTITIONS: str(_get_state_partitions(spark)),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.idle_batches
            ).lower(),
            **self.settings,
        }


# Starts a streaming job on an input stream, writing to an output path.
QueryStarter = Callable[[DataFrame, str, RunConfig], StreamingQuery]


def await_batch(query: StreamingQuery, batch_id: int) -> StreamingQueryProgress:
    """Block until the query completes the given batch and return its progress report."""

    def is_batch_complete(progress: StreamingQueryProgress | None) -> bool:
        return (
            progress is not None
            and progress.batchId == batch_id
            and "addBatch" in progress.durationMs
        )

    while True:
        was_active = query.isActive
        # This can return early if a source poll began just before the input arrived.
        query.processAllAvailable()
        latest = query.lastProgress
        report = (
            latest
            if is_batch_complete(latest)
            else next(filter(is_batch_complete, query.recentProgress), None)
        )
        if report is not None:
            return report
        if not was_active:
            raise RuntimeError(f"The query stopped before batch {batch_id}")


def await_queries(
    queries: Sequence[StreamingQuery], stop_event: threading.Event | None = None
) -> None:
    """Block until all queries terminate or ``stop_event`` is set. If one fails, stop the others and raise its error."""
    stop_event = stop_event or threading.Event()
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            if stop_event.wait(_POLL_SECONDS):
                break
    finally:
        for query in queries:
            stop_gracefully(query)
    for query in queries:
        query.awaitTermination()


def run_until_shutdown(queries: Sequence[StreamingQuery]) -> None:
    """Like ``await_queries``, but stop gracefully on SIGINT or SIGTERM. Must be called from the main thread."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        await_queries(queries, stop_event)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 600) -> None:
    """Wait for the current batch to finish, then stop the query. An interrupted batch is reprocessed on restart."""

    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_ts = get_last_progress_ts()
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_ts() == initial_ts
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _get_state_partitions(spark: SparkSession) -> int:
    """One per core, as each saves its state in every batch. The number is fixed by the first start, so a cluster that
    is going to grow can ask for more with ``spark.sql.shuffle.partitions``, and one that sizes itself has to.
    """
    uses_dynamic_allocation = spark.conf.get(
        "spark.dynamicAllocation.enabled", "false"
    ).lower() == "true" and not is_local(spark)
    if uses_dynamic_allocation and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        raise RuntimeError(
            f"Under dynamic allocation, set {SHUFFLE_PARTITIONS}: it fixes a stream's state for good"
        )
    num_cores = core_count(spark)
    requested_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or num_cores)
    return (
        min(requested_partitions, num_cores)
        if is_local(spark)
        else requested_partitions
    )
