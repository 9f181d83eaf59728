"""A registry for querying versioned tables by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipeworks.operators.views import run_sql
from pipeworks.sources.versioned import Commit, VersionedTable


class TableRegistry:
    """Resolves table names per statement, so queries see new commits from any writer. No data is copied."""

    def __init__(self):
        self._names: dict[str, tuple[VersionedTable, int | None]] = {}

    def register(
        self, name: str, table: VersionedTable, version: int | None = None
    ) -> None:
        """Register ``table`` as ``name``, pinned to ``version`` or tracking the latest version if omitted."""
        if name.lower() in self._names:
            raise ValueError(f"The name {name} is taken")
        table.commit(version)
        self._names[name.lower()] = table, version

    def sql(self, statement: str) -> DataFrame:
        """Run a query against a snapshot of the registered tables. Later commits do not affect the result."""
        return run_sql(
            statement,
            **{
                name: table.read(version)
                for name, (table, version) in self._names.items()
            },
        )

    def overwrite(self, name: str, query: str) -> Commit:
        """Overwrite a table with the result of ``query``, creating a new version."""
        table, version = self._names[name.lower()]
        if version is not None:
            raise ValueError(
                f"{name} stands for version {version}, which cannot change"
            )
        return table.overwrite(self.sql(query))

    def history(self, name: str, limit: int | None = None) -> DataFrame:
        return self._names[name.lower()][0].history(limit)
