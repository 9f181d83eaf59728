"""Test harness for running streaming jobs on manually supplied input."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sources import stream_files
from tests.building import make_arrow_table


class StreamHarness:
    """Manage the landing, output and checkpoint directories of one streaming job."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.schema = schema
        self.landing = folder / "landing"
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self.landing.mkdir(parents=True)

    def stream(self) -> DataFrame:
        return stream_files(self.spark, str(self.landing), schema=self.schema)

    def deliver(self, rows: list[tuple] | pa.Table) -> None:
        file_name = f"{len(list(self.landing.iterdir()))}.parquet"
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(self.schema, rows)
        )
        pq.write_table(arrow_table, self.landing / f".{file_name}")
        (self.landing / f".{file_name}").rename(self.landing / file_name)

    def run(self, start, rows: list[tuple] | pa.Table | None = None, **options) -> None:
        """Write any given rows, then run the job from its checkpoint until all available input is processed."""
        if rows is not None:
            self.deliver(rows)
        start(
            self.stream(), self.output, RunConfig(self.checkpoint), **options
        ).awaitTermination()

    def crash_before_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the write, so Spark replays that batch."""
        last_commit = max(
            Path(self.checkpoint, "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
