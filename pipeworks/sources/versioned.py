"""Versioned Parquet tables with time travel.

Each write goes to its own folder under ``data`` and is then committed with a small JSON log entry under ``history``.
A version consists of the folders from the last overwrite up to its own. A write is invisible until its log entry
exists, so a failed job leaves the table unchanged, and a table can be overwritten by a query that reads from it.

Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipeworks import storage
from pipeworks.sources.files import list_files
from pipeworks.sources.records import from_records

log = logging.getLogger(__name__)

CREATE = "ErrorIfExists"
APPEND = "Append"
OVERWRITE = "Overwrite"
DEFAULT_RETENTION = timedelta(days=7)
VERSION_COLUMN = "_version"

_FOLDER_COLUMN = "_commit"
_HISTORY_SCHEMA = (
    "version int, operation string, save_mode string, read_version int, rows_written bigint, num_files bigint, "
    "num_bytes bigint, committed_at timestamp"
)

CommitMetadata = Mapping[str, int | str]


class VersionNotFoundError(LookupError):
    """The requested table or version does not exist or has expired."""


@dataclass(frozen=True)
class Commit:
    """An entry in the commit log.

    ``base_version`` is the oldest commit whose rows are part of this version. ``marks`` holds progress metadata that
    writers commit together with their rows; later commits inherit it.
    """

    version: int
    operation: str
    save_mode: str
    read_version: int | None
    rows_written: int
    num_files: int
    num_bytes: int
    committed_at: datetime
    folder: str
    base_version: int
    schema: dict
    partition_by: list[str]
    marks: dict[str, int | str]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class VersionedTable:
    """A handle to the versioned table at ``path``. ``clock`` is used for commit timestamps and retention checks."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.clock = clock
        self._entries: dict[int, Commit] = {}
        self._own_folders: dict[int, storage.ManagedFolder] = {}
        self._last_closed = -1

    def create(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        metadata: CommitMetadata | None = None,
    ) -> Commit:
        """Write version 0. Empty strings in partition columns are stored as null."""
        return self._commit(df, "WRITE", CREATE, metadata, partition_by)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> Commit:
        """Append ``df`` as a new version without modifying existing files. Creates the table if needed."""
        return self._commit(df, "WRITE", APPEND, metadata)

    def overwrite(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        operation: str = "WRITE",
    ) -> Commit:
        """Replace the table contents with ``df`` as a new version. Creates the table if needed."""
        return self._commit(df, operation, OVERWRITE, metadata)

    def restore(self, version: int) -> Commit:
        """Restore the rows and commit metadata of an earlier version as a new version."""
        return self._commit(
            self.read(version),
            "RESTORE",
            OVERWRITE,
            self.commit(version).marks,
            inherit_marks=False,
        )

    def convert(self, source_path: str, partition_ddl: str = "") -> Commit:
        """Copy a Parquet dataset as version 0. ``partition_ddl`` declares partition columns, e.g. ``dept string``."""
        partition_schema = (
            StructType.fromDDL(partition_ddl) if partition_ddl else StructType()
        )
        data_schema = (
            self.spark.read.parquet(source_path, recursiveFileLookup=True)
            .drop(*partition_schema.names)
            .schema
        )
        df = self.spark.read.schema(
            StructType([*data_schema, *partition_schema])
        ).parquet(source_path)
        return self._commit(df, "CONVERT", CREATE, None, partition_schema.names)

    def newest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the table does not exist yet."""
        version = self._last_present(self._entry_path, max(self._entries, default=-1))
        return self._entry(version) if version >= 0 else None

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version`` (default: latest)."""
        latest = self.newest()
        if latest is None:
            raise VersionNotFoundError(f"There is no table at {self.path}")
        if version is not None and not 0 <= version <= latest.version:
            raise VersionNotFoundError(f"{self.path} has no version {version}")
        return latest if version is None else self._entry(version)

    def commits(self, since: int = 0) -> list[Commit]:
        return [
            self._entry(version)
            for version in range(max(since, 0), self.commit().version + 1)
        ]

    def mark(self, key: str) -> int | str | None:
        """Return the latest commit metadata value for ``key``, if any."""
        latest = self.newest()
        return latest.marks.get(key) if latest else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self.read_with_origin(version).drop(VERSION_COLUMN)

    def read_with_origin(self, version: int | None = None) -> DataFrame:
        """Like ``read``, but include ``VERSION_COLUMN``, the version that wrote each row."""
        return self.read_written(self._live(version))

    def read_written(self, commits: Sequence[Commit]) -> DataFrame:
        """Read only the rows written by ``commits``, including ``VERSION_COLUMN``."""
        oldest = self._readable(
            min((commit.version for commit in commits), default=None)
        )
        reader = self.spark.read.schema(oldest.columns.add(_FOLDER_COLUMN, "string"))
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *self._paths(commits)
        )
        row_version = F.substring_index(_FOLDER_COLUMN, "_", 1).cast("int")
        return df.select(*oldest.columns.names, row_version.alias(VERSION_COLUMN))

    def history(self, limit: int | None = None) -> DataFrame:
        """Return one row per commit, newest first, up to ``limit`` rows if given."""
        since = 0 if limit is None else self.commit().version - limit + 1
        return from_records(
            self.spark,
            [asdict(commit) for commit in reversed(self.commits(since))],
            _HISTORY_SCHEMA,
        )

    def describe(self) -> DataFrame:
        """Return one row per column of the latest version, with the version number and size of its live data."""
        live_commits = self._live(None)
        latest = live_commits[-1]
        table_stats = {
            "version": latest.version,
            "num_rows": sum(commit.rows_written for commit in live_commits),
            "num_files": sum(commit.num_files for commit in live_commits),
            "size_bytes": sum(commit.num_bytes for commit in live_commits),
        }
        columns = [
            {
                "col_name": field.name,
                "col_no": position,
                "data_type": field.dataType.simpleString(),
                "is_partition": field.name in latest.partition_by,
                **table_stats,
            }
            for position, field in enumerate(latest.columns, start=1)
        ]
        return from_records(
            self.spark,
            columns,
            "col_name string, col_no int, data_type string, is_partition boolean, version int, num_rows bigint, "
            "num_files bigint, size_bytes bigint",
        )

    def write_manifest(self, path: str, version: int | None = None) -> None:
        """Write a text manifest to the folder ``path``, listing the version's data files one per line."""
        list_files(self.spark, self._paths(self._live(version))).select(
            "path"
        ).write.text(path)

    def expired_commits(self, retention: timedelta = DEFAULT_RETENTION) -> list[Commit]:
        """Return the commits whose rows were overwritten more than ``retention`` ago."""
        return [self._entry(version) for version in range(self._first_kept(retention))]

    def expired_files(self, retention: timedelta = DEFAULT_RETENTION) -> DataFrame:
        """Return the ``path`` and ``length`` of expired files still in storage. This is a dry run of ``vacuum``."""
        folders = self._paths(self.expired_commits(retention))
        return list_files(
            self.spark,
            [folder for folder in folders if storage.exists(self.spark, folder)],
        )

    def vacuum(self, retention: timedelta = DEFAULT_RETENTION) -> list[Commit]:
        """Mark expired versions as unreadable, delete their data, and return the commits whose data was deleted.

        Only folders written by this instance are deleted, never a path read from the commit log. Expired data from
        earlier runs is still listed by ``expired_files`` and is left to the storage system's own cleanup.
        """
        first_retained_version = self._first_kept(retention)
        for version in range(self.first_readable(), first_retained_version):
            storage.publish(self.spark, self._closing_path(version), b"")
        vacuumed_commits = [
            self._entry(version)
            for version in self._own_folders
            if version < first_retained_version
        ]
        for commit in vacuumed_commits:
            self._own_folders.pop(commit.version).remove()
            log.info("Deleted the data of version %d of %s", commit.version, self.path)
        return vacuumed_commits

    def first_readable(self) -> int:
        """Return the oldest version that ``vacuum`` has not marked as unreadable."""
        self._last_closed = self._last_present(self._closing_path, self._last_closed)
        return self._last_closed + 1

    def _commit(
        self,
        df: DataFrame,
        operation: str,
        save_mode: str,
        metadata: CommitMetadata | None,
        partition_by: Sequence[str] = (),
        inherit_marks: bool = True,
    ) -> Commit:
        previous = self.newest()
        if previous and save_mode == CREATE:
            raise FileExistsError(f"There is a table at {self.path} already")
        if previous:
            df = _conform_to_schema(df, previous.columns)
            partition_by = previous.partition_by
        version = previous.version + 1 if previous else 0

        folder = storage.ManagedFolder(
            self.spark, f"{self.path}/data", f"{_FOLDER_COLUMN}={version}"
        )
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        observation = Observation()
        writer = output_df.observe(observation, F.count("*").alias("rows")).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(folder.path, "append", list(partition_by))
        usage = storage.get_storage_usage(self.spark, folder.path)
        now = self.clock()
        commit = Commit(
            version=version,
            operation=operation,
            save_mode=save_mode,
            read_version=previous.version if previous else None,
            rows_written=observation.get["rows"],
            num_files=usage.files,
            num_bytes=usage.bytes,
            committed_at=max(now, previous.committed_at) if previous else now,
            folder=folder.path.rpartition("/")[2],
            base_version=(
                previous.base_version if previous and save_mode == APPEND else version
            ),
            schema=df.schema.jsonValue(),
            partition_by=list(partition_by),
            marks={
                **(previous.marks if previous and inherit_marks else {}),
                **(metadata or {}),
            },
        )
        storage.publish(
            self.spark,
            self._entry_path(version),
            json.dumps(asdict(commit), default=str).encode(),
        )
        self._entries[version], self._own_folders[version] = commit, folder
        log.info(
            "%s is at version %d after writing %d rows",
            self.path,
            version,
            commit.rows_written,
        )
        return commit

    def _live(self, version: int | None) -> list[Commit]:
        commit = self._readable(version)
        return [
            self._entry(live_version)
            for live_version in range(commit.base_version, commit.version + 1)
        ]

    def _readable(self, version: int | None) -> Commit:
        commit = self.commit(version)
        if version is not None and version < self.first_readable():
            raise VersionNotFoundError(f"Version {version} of {self.path} has expired")
        return commit

    def _first_kept(self, retention: timedelta) -> int:
        """Return the oldest version whose data was live within ``retention``. Relies on monotonic commit times."""
        versions = range(self.commit().version + 1)
        cutoff = self.clock() - retention
        cutoff_index = bisect_left(
            versions, cutoff, key=lambda version: self._entry(version).committed_at
        )
        return self._entry(cutoff_index - 1).base_version if cutoff_index else 0

    def _entry(self, version: int) -> Commit:
        if version not in self._entries:
            fields = json.loads(
                storage.read_bytes(self.spark, self._entry_path(version))
            )
            self._entries[version] = Commit(
                **fields
                | {"committed_at": datetime.fromisoformat(fields["committed_at"])}
            )
        return self._entries[version]

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/history/{version:020}.json"

    def _closing_path(self, version: int) -> str:
        return f"{self.path}/closed/{version:020}"

    def _last_present(self, get_path: Callable[[int], str], last_known: int) -> int:
        """Find the last version whose path exists. Versions are contiguous, so exponential search avoids a listing."""
        step = 1
        while step:
            found = storage.exists(self.spark, get_path(last_known + step))
            last_known, step = (
                (last_known + step, step * 2) if found else (last_known, step // 2)
            )
        return last_known

    def _paths(self, commits: Sequence[Commit]) -> list[str]:
        return [f"{self.path}/data/{commit.folder}" for commit in commits]


def read_manifest(
    spark: SparkSession, manifest_path: str, schema: StructType
) -> DataFrame:
    """Read a manifest's files without the commit log, as an external engine would. Adds a ``file`` column."""
    paths = [line.value for line in spark.read.text(manifest_path).collect()]
    reader = spark.read.schema(schema)
    if paths:
        reader = reader.option(
            "basePath", paths[0].rpartition(f"/{_FOLDER_COLUMN}=")[0]
        )
    escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
    return reader.parquet(*escaped_paths).select(
        *schema.names, F.col("_metadata.file_path").alias("file")
    )


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected:
        raise ValueError(
            f"The table has the columns {expected}, but the rows have {dict(df.dtypes)}"
        )
    return df.select(*expected)
