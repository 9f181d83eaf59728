"""Built-in jobs over the standard tables, with one package per domain.

A job is a function that takes a SparkSession and the data directory and returns a DataFrame. Any intermediate output
is written to a new directory in shared storage. Each package's ``sql`` module defines a DuckDB reference query for
each job, under the job's name in upper case; the tests compare the two results.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job that can be run by name from the command line."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
