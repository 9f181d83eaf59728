"""Shared storage utilities: working folders, checkpointing and basic filesystem operations.

Paths are resolved through the Hadoop FileSystem API, so they can be on HDFS, an object store or a local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pipeworks.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pipeworks-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Generate a unique name for a folder, table or view."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a single job run."""
    return _qualify_path(
        spark, f"{get_shared_folder(spark)}/pipeworks/{make_unique_name(label)}"
    )


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``rows`` to shared storage, where they survive executor loss.

    Parquet is used rather than an RDD checkpoint because it is smaller and supports column pruning.
    """
    path = new_work_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpoint_to_parquet``, but delete the files when the ``with`` block exits."""
    spark = rows.sparkSession
    with ManagedFolder(
        spark, f"{get_shared_folder(spark)}/pipeworks", "staged"
    ) as folder:
        rows.write.parquet(folder.path, "append")
        yield spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


class ManagedFolder:
    """A uniquely named folder created by this run. It is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{make_unique_name(label)}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    return _qualify_path(spark, path).startswith("file:")


def moves_folders_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether the path's filesystem renames folders atomically. Object stores move them file by file."""
    return _qualify_path(spark, path).startswith(
        ("file:", "hdfs:", "viewfs:", "abfs:", "abfss:")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the count and total size of the files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, contents: bytes) -> None:
    """Create a small file atomically. Fails if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/{make_unique_name('.draft')}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    move(spark, temp_path, path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
