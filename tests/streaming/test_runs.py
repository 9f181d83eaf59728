import os
import threading
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pipeworks.plans.people import messages
from pipeworks.plans.trades.messages import continuous_message_relay, low_latency
from pipeworks.session import core_count
from pipeworks.sources.versioned import VersionedTable
from pipeworks.streaming import topics
from pipeworks.streaming.progress import build_status_report
from pipeworks.streaming.runs import RunConfig, stop_gracefully, await_queries
from pipeworks.streaming.sinks import append_to_folder, commit_batches
from pipeworks.streaming.sources import (
    start_on_landing_folder,
    stream_files,
    stream_table,
)
from pipeworks.streaming.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    as_text,
    from_kafka_records,
    resolve_topic,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.streaming.feeding import StreamHarness


def wait_until(condition, seconds: float = 60) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_starting_query_leaves_session_conf_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamHarness(spark, tmp_path, "n int").run(append_to_folder, [(1,)])
    assert spark.conf.getAll == original_conf


def test_stopped_fan_out_sink_catches_up_after_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)
    for msg_id, only_sink in enumerate([None, "table", None]):
        harness.deliver([(msg_id, None, b'{"id": %d, "name": "a"}' % msg_id)])
        await_queries(
            messages.start_fan_out(
                harness.stream(),
                harness.output,
                RunConfig(harness.checkpoint),
                only=only_sink,
            )
        )
        assert FolderTopic(f"{harness.output}/messages").read(spark).count() == (
            1 if only_sink else msg_id + 1
        )
    for sink in ("messages", "table"):
        assert_same_rows(
            spark.read.parquet(f"{harness.output}/{sink}").select("msg_id"),
            [(0,), (1,), (2,)],
        )


def test_query_failure_propagates_and_stops_other_queries(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "n int")
    harness.deliver([(1,)])
    run_config = RunConfig(harness.checkpoint, "1 second")
    failing_df = harness.stream().select(
        F.raise_error("disk full").cast("int").alias("n")
    )
    queries = [
        append_to_folder(df, f"{harness.output}/{name}", run_config.branch(name))
        for name, df in (("sound", harness.stream()), ("failing", failing_df))
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries(queries)
    status_df = build_status_report(spark, queries).select("name", "state")
    assert to_tuples(status_df) == [("sound", "stopped"), ("failing", "failed")]


def test_graceful_stop_waits_for_in_flight_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "n int")
    batch_started = threading.Event()
    harness.deliver([(1,)])
    table = VersionedTable(spark, harness.output)

    def write_with_delay(batch_df, marks):
        batch_started.set()
        time.sleep(1)
        table.append(batch_df, marks)

    query = commit_batches(
        harness.stream(),
        table,
        write_with_delay,
        RunConfig(harness.checkpoint, "1 hour"),
    )
    assert (
        batch_started.wait(60)
        and build_status_report(spark, [query]).first().state == "active"
    )
    stop_gracefully(query)
    assert to_tuples(table.read()) == [(1,)] and table.mark(query.id) == 0


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    for run_index in range(2):
        harness = StreamHarness(spark, tmp_path / str(run_index), "n int")
        harness.run(
            lambda df, _, run_config: commit_batches(
                df, table, table.append, run_config
            ),
            [(run_index,)],
        )
    assert_same_rows(table.read(), [(0,), (1,)])


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a function that starts file ingestion from ``landing``, with sibling ``archive`` and ``output`` directories."""
    (tmp_path / "landing").mkdir()
    paths = {"source": f"{tmp_path}/landing", "archive": f"{tmp_path}/archive"}

    def start_ingest(interval: str | None):
        run_config = RunConfig(f"{tmp_path}/checkpoint", interval)
        return start_on_landing_folder(
            messages.start_file_ingest, spark, f"{tmp_path}/output", run_config, **paths
        )

    return start_ingest


def test_available_now_ingest_archives_all_files_regardless_of_age(
    spark, tmp_path, ingest
):
    for file_index, mtime in enumerate([time.time(), 86_400]):
        file = tmp_path / "landing" / f"file {file_index}%.json"
        file.write_text(f'{{"id": {file_index}}}\r\n\n')
        os.utime(file, (mtime, mtime))
        ingest(interval=None)
        assert not file.exists() and (tmp_path / "archive" / file.name).exists()
    assert_same_rows(
        spark.read.json(f"{tmp_path}/output"), [("Unknown", 0), ("Unknown", 1)]
    )


def test_running_ingest_archives_files_from_earlier_batches(tmp_path, ingest):
    query = ingest(interval="0 seconds")
    try:
        for batch_id in range(2):
            (tmp_path / "arriving").write_text("{}")
            (tmp_path / "arriving").rename(tmp_path / "landing" / f"{batch_id}.json")
            wait_until((tmp_path / "checkpoint" / "commits" / str(batch_id)).exists)
        wait_until(lambda: list((tmp_path / "archive").rglob("0.json")))
    finally:
        stop_gracefully(query)


def test_file_stream_infers_schema_from_existing_files(spark, tmp_path):
    (tmp_path / "first.json").write_text('{"id": 1, "name": "a"}')
    assert stream_files(spark, str(tmp_path), "json").dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="staff.parquet"):
        stream_table(spark, str(tmp_path), "staff")


def test_json_relay_is_idempotent(spark, table, tmp_path):
    topic = FolderTopic(str(tmp_path))
    input_df = table(
        MESSAGE_SCHEMA, (1, None, '{"x": 1, "name": "é\\u001f\\t", "id": 2}'.encode())
    )
    topic.send(messages.relay_json(input_df))
    assert to_tuples(as_text(topic.read(spark))) == [
        (1, "é\x1f\t", '{"id":2,"name":"é\\u001F\\t"}')
    ]
    assert_same_rows(messages.relay_json(topic.read(spark)), topic.read(spark))


def test_kafka_topic_is_resolved_from_uri_and_read_from_earliest_offset(table):
    topic = resolve_topic("kafka://one:9092,two:9092/people")
    broker_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert topic.reader_options() == broker_options | {
        "subscribe": "people",
        "startingOffsets": "earliest",
    }
    assert topic.writer_options() == broker_options | {"topic": "people"}
    with pytest.raises(ValueError, match="servers/topic"):
        resolve_topic("kafka://one:9092")

    records_df = table(
        "partition int, offset bigint, key binary, value binary",
        (0, 5, None, b"a"),
        (1, 5, None, b"b"),
    )
    assert from_kafka_records(records_df).select("msg_id").distinct().count() == 2


def test_only_kafka_relay_uses_continuous_trigger():
    run_config = RunConfig("checkpoint", "1 second")
    kafka_topic = KafkaTopic("one:9092", "trades")
    assert low_latency(run_config, kafka_topic, kafka_topic).trigger() == {
        "continuous": "1 second"
    }
    assert low_latency(run_config, kafka_topic, FolderTopic("folder")).trigger() == {
        "processingTime": "0 seconds"
    }
    assert replace(run_config, interval=None).trigger() == {"availableNow": True}


def test_file_relay_uses_small_checkpointed_micro_batches(
    spark, generated_dir, monkeypatch
):
    monkeypatch.setattr(topics, "SMALL_FILE_ROWS", max(400 // core_count(spark), 1))
    relayed_df = continuous_message_relay(spark, generated_dir)
    sink_dir = Path(urlparse(relayed_df.inputFiles()[0]).path).parent
    committed_batch_ids = sorted(
        int(path.name) for path in sink_dir.parent.glob("checkpoint/commits/[0-9]*")
    )
    first_sink_commit = sink_dir / "_spark_metadata/0"
    last_offset_file = sink_dir.parent / f"checkpoint/offsets/{committed_batch_ids[-1]}"
    assert len(committed_batch_ids) >= relayed_df.count() / 400 > 4
    assert first_sink_commit.stat().st_mtime_ns < last_offset_file.stat().st_mtime_ns


def test_larger_backlog_increases_rows_per_file_instead_of_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "SMALL_FILE_ROWS", 10)
    monkeypatch.setattr(topics, "core_count", lambda _: 2)

    def send_and_count_files(num_rows: int) -> int:
        topic = FolderTopic(f"{tmp_path}/{num_rows}", low_latency=True)
        value_col = F.col("id").cast("string")
        backlog_df = topics.as_messages(
            spark.range(0, num_rows, 1, 2),
            "id",
            None,
            F.when(F.col("id") % 7 > 0, value_col),
        )
        topic.send(backlog_df)
        assert_same_rows(as_text(topic.read(spark)), as_text(backlog_df))
        return len(topic.read(spark).inputFiles())

    assert [send_and_count_files(num_rows) for num_rows in (0, 40, 200, 600)] == [
        1,
        4,
        20,
        20,
    ]


@pytest.mark.parametrize(
    ("key", "value"), [(None, b"v" * 992), (b"k" * 992, None)], ids=["value", "key"]
)
def test_large_messages_reduce_rows_per_file_to_limit_batch_duration(
    spark, table, tmp_path, monkeypatch, key, value
):
    monkeypatch.setattr(topics, "FULL_FILE_BYTES", 5_000)
    topic = FolderTopic(str(tmp_path), low_latency=True)
    topic.send(
        table(MESSAGE_SCHEMA, *((msg_id, key, value) for msg_id in range(20))).coalesce(
            1
        )
    )
    assert (
        to_tuples(
            topic.read(spark).groupBy("_metadata.file_name").count().select("count")
        )
        == [(5,)] * 4
    )


def test_continuous_query_emits_records_and_checkpoints_progress(spark, tmp_path):
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=20, numPartitions=1)
    run_config = RunConfig(str(tmp_path), "1 second", continuous=True, name="ticks")
    query = run_config.start(spark, rate_df.writeStream.format("memory"))
    try:
        wait_until(
            lambda: list(tmp_path.glob("commits/[0-9]*"))
            and spark.table("ticks").take(1)
        )
    finally:
        stop_gracefully(query)
    assert not query.isActive
