"""Jobs that relay trade messages or compute their sizes without decoding the payload."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.custom import Batches, map_partitions_with_index
from pipeworks.plans import job
from pipeworks.sources.tables import read_table
from pipeworks.storage import new_work_path
from pipeworks.streaming.runs import RunConfig, stop_gracefully
from pipeworks.streaming.topics import (
    FolderTopic,
    Topic,
    as_messages,
    as_text,
    resolve_topic,
)

PROGRESS_INTERVAL = "1 second"


def low_latency(run: RunConfig, source: Topic, sink: Topic) -> RunConfig:
    """Return ``run`` with continuous processing, checkpointing at its interval, if both topics support it.

    Spark has no continuous mode for files, so they use back-to-back micro-batches with a checkpoint per batch.
    """
    if source.supports_continuous and sink.supports_continuous:
        return replace(run, continuous=True)
    return replace(run, interval="0 seconds")


def start_relay(messages: DataFrame, output: str, run: RunConfig) -> StreamingQuery:
    """Publish messages to another topic unchanged."""
    return resolve_topic(output).publish(messages, run)


@job
def continuous_message_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay every trade using the lowest-latency trigger the topics support, and return the delivered messages."""
    work_dir = new_work_path(spark, "trade_relay")
    source = FolderTopic(f"{work_dir}/input", low_latency=True)
    sink = FolderTopic(f"{work_dir}/output")
    trades = read_table(spark, data_dir, "trade_messages")
    source.send(as_messages(trades, "msg_id", F.col("msg_key"), F.col("payload")))
    run = low_latency(
        RunConfig(f"{work_dir}/checkpoint", PROGRESS_INTERVAL), source, sink
    )
    query = start_relay(source.stream(spark), sink.path, run)
    try:
        query.processAllAvailable()
    finally:
        stop_gracefully(query)
    return as_text(sink.read(spark))


@job
def trade_partition_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload size in bytes, partition index and row number within the partition."""

    def tag_partition(partition_index: int, batches: Batches) -> Batches:
        index_scalar = pa.scalar(partition_index, pa.int32())
        row_offset = 0
        for batch in batches:
            yield pa.record_batch(
                {
                    "msg_id": batch["msg_id"],
                    "payload_bytes": pc.binary_length(batch["payload"]).cast(
                        pa.int32()
                    ),
                    "slice_no": pa.repeat(index_scalar, batch.num_rows),
                    "row_in_slice": np.arange(
                        row_offset + 1, row_offset + batch.num_rows + 1, dtype=np.int64
                    ),
                }
            )
            row_offset += batch.num_rows

    messages = read_table(spark, data_dir, "trade_messages").select("msg_id", "payload")
    return map_partitions_with_index(
        messages,
        tag_partition,
        "msg_id bigint, payload_bytes int, slice_no int, row_in_slice bigint",
    )
