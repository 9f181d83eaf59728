"""A versioned table with one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipeworks.operators.aggregates import last_per_key
from pipeworks.sources.versioned import (
    APPEND,
    VERSION_COLUMN,
    Commit,
    CommitMetadata,
    VersionedTable,
)

# Minimum number of upserts for size-based compaction. Fewer are cheap to read, regardless of size.
MIN_UPSERTS = 8


class KeyedTable:
    """A merge-on-read table. An upsert writes only its input rows, so its cost is independent of the table size.

    Reads return the latest row per key. With a ``sequence`` column, the highest value wins regardless of commit order.
    To keep reads cheap, the table is compacted once the upserts are as large as the base version, which keeps
    compaction cost proportional to the changes, or once ``max_upserts`` have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: str | None = None,
        max_upserts: int = 512,
    ):
        self.versions = VersionedTable(spark, path)
        self.keys = list(keys)
        self._max_upserts = max_upserts
        self._order = [sequence, VERSION_COLUMN] if sequence else [VERSION_COLUMN]

    def exists(self) -> bool:
        return self.versions.newest() is not None

    def start_with(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.versions.create(df)

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Upsert ``df`` as a new version. It must contain at most one row per key."""
        base_commit, *upserts = self.versions.commits(
            since=self.versions.append(df, metadata).base_version
        )
        size_threshold_reached = (
            len(upserts) >= MIN_UPSERTS
            and sum(commit.num_bytes for commit in upserts) >= base_commit.num_bytes
        )
        if size_threshold_reached or len(upserts) >= self._max_upserts:
            self.versions.overwrite(self.read(), operation="COMPACT")

    def read(
        self, version: int | None = None, *, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key as of ``version`` (default: latest).

        ``only`` restricts the result to the keys it contains. If it is small, the other rows are not shuffled.
        """
        commit = self.versions.commit(version)
        df = self.versions.read_with_origin(commit.version)
        if only is not None:
            df = df.join(
                only, [df[key].eqNullSafe(only[key]) for key in self.keys], "semi"
            )
        if commit.version > commit.base_version:
            df = last_per_key(df, self.keys, self._order)
        return df.drop(VERSION_COLUMN)

    def upserts(self) -> list[Commit]:
        """Return the commits made by ``upsert``. Use ``versions.read_written`` to read their rows."""
        return [
            commit for commit in self.versions.commits() if commit.save_mode == APPEND
        ]
