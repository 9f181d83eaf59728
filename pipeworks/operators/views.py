"""Temporary view helpers for running SQL on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame


@contextmanager
def session_view(rows: DataFrame, name: str) -> Iterator[str]:
    """Register ``rows`` as a temp view in its session and drop it on exit. DataFrames built from it remain valid."""
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


@contextmanager
def shared_view(rows: DataFrame, name: str) -> Iterator[str]:
    """Like ``session_view``, but register a global temp view visible to all sessions and yield its qualified name."""
    rows.createGlobalTempView(name)
    try:
        yield f"{rows.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"
    finally:
        rows.sparkSession.catalog.dropGlobalTempView(name)


def run_sql(statement: str, **views: DataFrame) -> DataFrame:
    """Run a SQL statement with each batch or streaming DataFrame registered as a temp view under its keyword name."""
    with ExitStack() as stack:
        for name, df in views.items():
            stack.enter_context(session_view(df, name))
        return next(iter(views.values())).sparkSession.sql(statement)
