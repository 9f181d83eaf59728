"""Message topics backed by Kafka or by a directory of files.

A message has a binary ``key`` and ``value``, and a ``msg_id`` giving its position in the original source topic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.session import core_count
from pipeworks.sources.files import read_files, write_files
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import append_to_folder
from pipeworks.streaming.sources import stream_files

MESSAGE_SCHEMA = "msg_id bigint, key binary, value binary"
SMALL_FILE_ROWS = 1_000
BATCHES_PER_BACKLOG = 10
# One core processes this many message bytes in a fraction of a second, so the query checkpoints about every second.
FULL_FILE_BYTES = 8 << 20

_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 47
_MSG_ID_BYTES = 8


def as_messages(
    rows: DataFrame, msg_id: str, key: Column | None, value: Column
) -> DataFrame:
    """Convert each row to a message. Strings are encoded as UTF-8."""
    key = F.lit(None) if key is None else key
    return rows.select(msg_id, key.cast("binary"), value.cast("binary")).toDF(
        "msg_id", "key", "value"
    )


def as_text(messages: DataFrame) -> DataFrame:
    """Decode text messages into ``msg_id``, ``msg_key`` and ``payload`` columns."""
    return messages.select(
        "msg_id",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Write to it with either one streaming query or ``send``, never both.

    Spark reads whole files. With ``low_latency``, ``send`` writes small files and each micro-batch reads one per core.
    In that mode ``send`` makes an extra pass to measure the messages, and writes larger files for a large backlog.
    """

    path: str
    low_latency: bool = False
    supports_continuous: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, schema=MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": core_count(spark)} if self.low_latency else {}
        )
        return stream_files(spark, self.path, schema=MESSAGE_SCHEMA, **rate_limit)

    def send(self, messages: DataFrame) -> None:
        max_records = _rows_per_file(messages) if self.low_latency else 0
        write_files(messages, self.path, mode="append", maxRecordsPerFile=max_records)

    def publish(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        return append_to_folder(messages, self.path, run)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires the ``spark-sql-kafka`` package.

    Spark's Kafka sink is at-least-once: a batch that is retried after a failure is sent again.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    supports_continuous: ClassVar[bool] = True

    def reader_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def send(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.save(
            format="kafka", mode="append", **self.writer_options()
        )

    def publish(self, messages: DataFrame, run: RunConfig) -> StreamingQuery:
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )
        return run.start(messages.sparkSession, writer)


Topic = FolderTopic | KafkaTopic


def resolve_topic(address: str, *, low_latency: bool = False) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port,host:port/name``, or a ``FolderTopic`` for any other path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, low_latency)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}servers/topic, not {address}")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are per partition, so the high ``msg_id`` bits hold the partition."""
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(msg_id.alias("msg_id"), "key", "value")


def _rows_per_file(messages: DataFrame) -> int:
    """Return the rows per file needed to process the messages in a few batches.

    Files are capped at ``FULL_FILE_BYTES``, based on the mean message size. Each batch has a fixed overhead that
    delays all later messages, and Spark repeatedly lists and logs all of a stream's files. If files stayed tiny,
    processing time would grow superlinearly with the backlog.
    """
    key_bytes, value_bytes = (
        F.coalesce(F.octet_length(col_name), F.lit(0)) for col_name in ("key", "value")
    )
    row_count, total_bytes = messages.agg(
        F.count("*"), F.sum(_MSG_ID_BYTES + key_bytes + value_bytes)
    ).first()
    if not row_count:
        return SMALL_FILE_ROWS
    target_rows = math.ceil(
        row_count / (core_count(messages.sparkSession) * BATCHES_PER_BACKLOG)
    )
    max_rows = math.ceil(FULL_FILE_BYTES * row_count / total_bytes)
    return min(max(target_rows, SMALL_FILE_ROWS), max_rows)
