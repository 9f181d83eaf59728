import signal
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pipeworks.cli import build_parser, main
from pipeworks.plans import all_jobs
from pipeworks.plans.services import SERVICES
from pipeworks.sources.tables import read_table, table_path
from pipeworks.sources.versioned import VersionedTable, VersionNotFoundError
from pipeworks.streaming.topics import FolderTopic, as_messages
from tests.awkward_tables import make_host_message, login, add_row_numbers
from tests.comparing import to_tuples
from tests.streaming.test_runs import wait_until

# Maps each service name prefix to its CLI input options and their directories, created by the `inputs` fixture.
SERVICE_INPUTS = {
    "account-balances": {"source": "account_ops"},
    "click-attribution": {"source": "events"},
    "host-": {"hosts": "hosts", "logins": "logins"},
    "last-logins": {"logins": "logins", "staff": "staff"},
    "message-relay": {"source": "trades"},
    "people-avro-consume": {"source": "avro"},
    "people-ingest": {"source": "lines"},
    "people-": {"source": "people"},
    "person-upsert": {"source": "person_changes", "dimension": "person_dim"},
    "phone-health-enrich": {"source": "phone_events", "stored": "phone_events"},
    "phone-": {"source": "phone_events"},
    "spending-": {"source": "account_ops"},
    "trade-": {"source": "trades"},
    "word-count": {"source": "lines"},
}


@pytest.fixture
def command(spark):
    def run_command(*argv) -> None:
        args = build_parser().parse_args(list(map(str, argv)))
        args.handle(spark, args)

    return run_command


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("inputs")

    def read_messages(
        table_name: str,
        condition: str = "true",
        id_col: str = "msg_id",
        value_col: str = "payload",
    ):
        return as_messages(
            read_table(spark, awkward_dir, table_name).filter(condition),
            id_col,
            None,
            F.col(value_col),
        )

    messages_by_topic = {
        "hosts": read_messages("cloud_messages", "topic = 'hosts'"),
        "logins": read_messages("cloud_messages", "topic = 'logins'"),
        "trades": read_messages("trade_messages"),
        "avro": read_messages("person_avro"),
        "people": read_messages(
            "person_records", id_col="record_id", value_col="raw_text"
        ),
    }
    for name, messages_df in messages_by_topic.items():
        messages_df.write.parquet(str(input_dir / name))
    for name in (
        "account_ops",
        "events",
        "person_changes",
        "person_dim",
        "phone_events",
        "staff",
    ):
        (input_dir / name).mkdir()
        (input_dir / name / "rows.parquet").write_bytes(
            Path(table_path(awkward_dir, name)).read_bytes()
        )
    read_table(spark, awkward_dir, "person_records").select("raw_text").write.text(
        str(input_dir / "lines")
    )
    return input_dir


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs()) and all(descriptions.values())


def test_run_writes_job_output(spark, command, awkward_dir, tmp_path):
    command(
        "run",
        "staff_column_summary",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "result",
        "--format",
        "json",
    )
    assert sorted(
        to_tuples(spark.read.json(str(tmp_path / "result")).select("col_name"))
    ) == [("age",), ("salary",)]


@pytest.mark.parametrize("service", SERVICES)
def test_service_writes_output_in_drain_mode(spark, command, inputs, tmp_path, service):
    input_dirs = next(
        dirs for prefix, dirs in SERVICE_INPUTS.items() if service.startswith(prefix)
    )
    input_args = [
        f"--{option}={inputs / dir_name}" for option, dir_name in input_dirs.items()
    ]
    output_args = [
        "--output",
        tmp_path / "out",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    command("stream", service, *input_args, *output_args, "--drain")
    part_files = list((tmp_path / "out").rglob("part-*"))
    assert (
        spark.read.load(list(map(str, part_files)), part_files[0].suffix[1:]).count()
        > 0
    )


def test_host_logins_spreads_skewed_backlog_key_across_partitions(
    spark, command, table, tmp_path
):
    def seed_topic(topic: str, messages: list[tuple]) -> str:
        df = table(
            "msg_id bigint, batch_no int, topic string, payload string",
            *add_row_numbers(messages),
        )
        FolderTopic(f"{tmp_path}/{topic}").send(
            as_messages(df, "msg_id", None, F.col("payload"))
        )
        return f"--{topic}={tmp_path}/{topic}"

    args = seed_topic("hosts", [make_host_message(1, "1", "10-00")]), seed_topic(
        "logins", [login(1, "1", "10-05")] * 400
    )
    command(
        "stream",
        "host-logins",
        *args,
        f"--output={tmp_path}/out",
        f"--checkpoint={tmp_path}/state",
        "--drain",
    )
    joined_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        joined_df.count() == 400
        and joined_df.select("_metadata.file_name").distinct().count() > 2
    )


def test_table_commands_inspect_restore_and_expire_versions(
    spark, command, tmp_path, capsys
):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.create(spark.range(1))
    table.overwrite(spark.range(5, 6))
    command("table", table.path, "restore", 0)
    command("table", table.path, "history", "--limit", 1)
    command("table", table.path, "describe")
    stdout = capsys.readouterr().out
    assert "RESTORE" in stdout and "WRITE" not in stdout and "bigint" in stdout

    command("table", table.path, "manifest", tmp_path / "manifest")
    command(
        "table",
        table.path,
        "expired",
        tmp_path / "expired",
        "--retain-hours",
        0,
        "--close",
    )
    active, expired = (
        set(to_tuples(spark.read.text(str(tmp_path / name))))
        for name in ("manifest", "expired")
    )
    assert (
        active
        and expired
        and not active & expired
        and to_tuples(table.read()) == [(0,)]
    )
    with pytest.raises(VersionNotFoundError):
        table.read(1)


def test_service_stops_gracefully_on_sigterm(inputs, tmp_path):
    args = [
        f"--source={inputs}/lines",
        f"--output={tmp_path}/out",
        f"--checkpoint={tmp_path}/checkpoint",
    ]
    with subprocess.Popen(
        [sys.executable, "-m", "pipeworks", "stream", "people-ingest", *args],
        cwd=Path(__file__).parent.parent,
        stdout=subprocess.PIPE,
        stderr=subprocess.DEVNULL,
        text=True,
    ) as process:
        try:
            wait_until((tmp_path / "checkpoint" / "offsets" / "0").exists, seconds=180)
            process.send_signal(signal.SIGTERM)
            stdout = process.communicate(timeout=180)[0]
        finally:
            process.kill()
    assert process.returncode == 0 and "stopped" in stdout
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
