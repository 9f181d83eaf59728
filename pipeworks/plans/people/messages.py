"""Streaming jobs that ingest person files and relay person messages as JSON, CSV or Avro.

Jobs that publish messages take a topic address as ``output``. Messages are keyed by the person's name. A message that
cannot be deserialized is forwarded as a record with all fields null, so no messages are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.text import to_csv_line, is_blank
from pipeworks.operators.avro import SchemaFile, decode_avro, encode_avro, load_schema
from pipeworks.operators.decoding import decode_csv, decode_json
from pipeworks.plans import job
from pipeworks.plans.people.records import (
    PERSON_AVRO_SCHEMA,
    PERSON_FIELDS,
    PERSON_SCHEMA,
    read_landing_text,
)
from pipeworks.sources.files import read_files, write_files
from pipeworks.storage import make_unique_name, new_work_path
from pipeworks.streaming.replay import drain
from pipeworks.streaming.runs import RunConfig, await_queries
from pipeworks.streaming.sinks import append_to_folder
from pipeworks.streaming.sources import start_on_landing_folder, stream_table
from pipeworks.streaming.topics import FolderTopic, as_messages, as_text, resolve_topic

UNKNOWN_COUNTRY = "Unknown"


def start_file_ingest(lines: DataFrame, output: str, run: RunConfig) -> StreamingQuery:
    """Parse JSON lines in ``value`` with the person schema, fill in null countries, and append to JSON files."""
    people = decode_json(
        lines.filter(~is_blank(F.col("value"))), "value", PERSON_SCHEMA
    ).select(*PERSON_FIELDS)
    return append_to_folder(
        people.fillna({"country": UNKNOWN_COUNTRY}), output, run, "json"
    )


def relay_json(messages: DataFrame) -> DataFrame:
    """Reserialize batch or streaming JSON messages as compact JSON, keeping only non-null schema fields."""
    return _to_messages_keyed_by_name(
        decode_json(messages, "value", PERSON_SCHEMA), _as_json()
    )


def start_json_relay(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Republish JSON messages as compact JSON containing only the schema fields."""
    return resolve_topic(output).publish(relay_json(messages), run)


def start_csv_relay(messages: DataFrame, output: str, run: RunConfig) -> StreamingQuery:
    """Republish CSV messages with exactly the four schema fields, quoted only where needed."""
    people = decode_csv(messages, "value", PERSON_SCHEMA)
    return resolve_topic(output).publish(
        _to_messages_keyed_by_name(people, to_csv_line(map(F.col, PERSON_FIELDS))), run
    )


def start_avro_publisher(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    *,
    schema_file: SchemaFile = PERSON_AVRO_SCHEMA,
) -> StreamingQuery:
    """Republish JSON messages as Avro."""
    people = encode_avro(
        _decode_json_people(messages), "avro", load_schema(schema_file)
    )
    return resolve_topic(output).publish(
        _to_messages_keyed_by_name(people, F.col("avro")), run
    )


def decode_avro_people(
    messages: DataFrame, schema_file: SchemaFile = PERSON_AVRO_SCHEMA
) -> DataFrame:
    """Deserialize batch or streaming Avro messages into typed rows. ``decoded`` is false for corrupt messages."""
    return decode_avro(
        messages.select("msg_id", "value"), "value", load_schema(schema_file)
    )


def start_avro_consumer(
    messages: DataFrame,
    output: str,
    run: RunConfig,
    *,
    schema_file: SchemaFile = PERSON_AVRO_SCHEMA,
) -> StreamingQuery:
    """Append Avro messages to a folder as typed rows."""
    return append_to_folder(decode_avro_people(messages, schema_file), output, run)


def start_people_table(
    messages: DataFrame, output: str, run: RunConfig
) -> StreamingQuery:
    """Append JSON messages to a folder as typed rows."""
    return append_to_folder(_decode_json_people(messages), output, run)


def start_fan_out(
    messages: DataFrame, output: str, run: RunConfig, *, only: str | None = None
) -> list[StreamingQuery]:
    """Fan out a stream to ``<output>/messages`` and ``<output>/table``, or resume just the sink named by ``only``.

    Each sink has its own query and checkpoint, so either can stop and catch up later without blocking the other.
    """
    sinks = {"messages": start_json_relay, "table": start_people_table}
    return [
        sinks[name](messages, f"{output}/{name}", run.branch(name))
        for name in ([only] if only else sinks)
    ]


@job
def people_file_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored JSON lines to a landing folder, ingest it as a stream, and return the output records."""
    work_dir = new_work_path(spark, "people_files")
    landing_dir = f"{work_dir}/landing"
    output = f"{work_dir}/output"
    write_files(
        read_landing_text(spark, data_dir, "json").select("raw_text"),
        landing_dir,
        "text",
    )
    run = RunConfig(f"{work_dir}/checkpoint")
    start_on_landing_folder(
        start_file_ingest,
        spark,
        output,
        run,
        source=landing_dir,
        archive=f"{work_dir}/archive",
    )
    return read_files(spark, output, "json", PERSON_SCHEMA)


@job
def people_json_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all JSON lines to a topic and return the published messages."""
    output_topic = FolderTopic(
        drain(start_json_relay, _read_lines_as_messages(spark, data_dir, "json"))
    )
    return as_text(output_topic.read(spark)).withColumnRenamed("msg_id", "record_id")


@job
def people_csv_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all CSV lines to a topic and return the published messages."""
    output_topic = FolderTopic(
        drain(start_csv_relay, _read_lines_as_messages(spark, data_dir, "csv"))
    )
    return as_text(output_topic.read(spark)).withColumnRenamed("msg_id", "record_id")


@job
def people_avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all JSON lines as Avro and return the published messages with hex-encoded payloads."""
    published_df = FolderTopic(
        drain(start_avro_publisher, _read_lines_as_messages(spark, data_dir, "json"))
    ).read(spark)
    return as_text(published_df.withColumn("value", F.hex("value"))).toDF(
        "record_id", "msg_key", "payload_hex"
    )


@job
def people_avro_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the Avro topic from the beginning and return one typed row per message."""
    messages = as_messages(
        stream_table(spark, data_dir, "person_avro"),
        "msg_id",
        F.col("msg_key"),
        F.col("payload"),
    )
    return spark.read.parquet(drain(start_avro_consumer, messages))


@job
def people_stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out all JSON lines to a topic and a table, and return the records from both, labelled by ``sink``."""
    work_dir = new_work_path(spark, "people_fan_out")
    run = RunConfig(f"{work_dir}/checkpoint", name=make_unique_name("people"))
    await_queries(
        start_fan_out(_read_lines_as_messages(spark, data_dir, "json"), work_dir, run)
    )
    topic_df = _decode_json_people(
        FolderTopic(f"{work_dir}/messages").read(spark)
    ).select(F.lit("messages").alias("sink"), "*")
    table_df = spark.read.parquet(f"{work_dir}/table").withColumn(
        "sink", F.lit("table")
    )
    return topic_df.unionByName(table_df).withColumnRenamed("msg_id", "record_id")


def _as_json() -> Column:
    return F.to_json(F.struct(*PERSON_FIELDS), {"ignoreNullFields": "true"})


def _to_messages_keyed_by_name(people: DataFrame, value: Column) -> DataFrame:
    return as_messages(people, "msg_id", F.col("name"), value)


def _decode_json_people(messages: DataFrame) -> DataFrame:
    return decode_json(messages, "value", PERSON_SCHEMA).select(
        "msg_id", *PERSON_FIELDS
    )


def _read_lines_as_messages(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    lines = stream_table(spark, data_dir, "person_records").filter(
        F.col("file_format") == file_format
    )
    return as_messages(lines, "record_id", None, F.col("raw_text"))
