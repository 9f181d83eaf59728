"""Jobs covering the lifecycle of a versioned payroll table, partitioned by department.

Unless a job states otherwise, version 0 creates the table with the early staff, version 1 appends the later staff,
and version 2 overwrites the table with only the later staff.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.operators.sets import labelled_union
from pipeworks.plans import job
from pipeworks.plans.staff.payroll import early_staff, later_staff, payroll
from pipeworks.sources.files import write_files
from pipeworks.sources.names import TableRegistry
from pipeworks.sources.records import from_records
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import (
    VersionedTable,
    VersionNotFoundError,
    read_manifest,
)
from pipeworks.storage import new_work_path

# Timestamps for the vacuum job's four commits and for the vacuum itself.
COMMIT_TIMES = tuple(datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2, 3, 10))
CLEAN_UP_TIME = datetime(2024, 3, 12, tzinfo=UTC)
RETENTION = timedelta(hours=200)

_ALL_VERSIONS = """
SELECT 0 AS version, * FROM created
UNION ALL SELECT 1, * FROM appended
UNION ALL SELECT 2, * FROM newest
"""

_CHANGES_SINCE_CREATION = """
WITH presence AS (
    SELECT dept, id, count_if(is_now) AS n_now, count_if(NOT is_now) AS n_then
    FROM (SELECT dept, id, true AS is_now FROM payroll UNION ALL SELECT dept, id, false FROM payroll_as_created)
    GROUP BY dept, id
)
SELECT dept, sum(n_now) AS n_rows, count_if(n_then = 0) AS n_added, count_if(n_now = 0) AS n_removed
FROM presence GROUP BY dept
"""


@job
def versioned_staff_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all three versions using SQL time travel after the final commit."""
    table = _overwrite_staff(_create_table(spark), read_table(spark, data_dir, "staff"))
    registry = TableRegistry()
    for name, version in {"created": 0, "appended": 1, "newest": None}.items():
        registry.register(name, table, version)
    return registry.sql(_ALL_VERSIONS)


@job
def versioned_staff_sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the table and its initial version for SQL, and diff each later version against it per department.

    The final commit restores the initial rows by overwriting the table through its registered name.
    """
    staff = read_table(spark, data_dir, "staff")
    table = _create_table(spark)
    registry = TableRegistry()
    table.create(payroll(early_staff(staff)), partition_by=["dept"])
    registry.register("payroll", table)
    registry.register("payroll_as_created", table, version=0)
    write_ops = (
        partial(table.append, payroll(later_staff(staff))),
        partial(table.overwrite, payroll(later_staff(staff))),
        partial(registry.overwrite, "payroll", "SELECT * FROM payroll_as_created"),
    )
    audits = {}
    for write_op in write_ops:
        version = write_op().version
        audits[version] = registry.sql(_CHANGES_SINCE_CREATION)
    return labelled_union("version", audits)


@job
def versioned_staff_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the append by restoring version 0, and return the snapshots before and after the restore."""
    table = _load_staff(_create_table(spark), read_table(spark, data_dir, "staff"))
    restore_commit = table.restore(0)
    version_before = restore_commit.read_version
    version_after = restore_commit.version
    return labelled_union(
        "version",
        {version_before: table.read(version_before), version_after: table.read()},
    )


@job
def versioned_staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history with the number of rows, files and bytes written per commit."""
    return _reopen_table(
        _overwrite_staff(_create_table(spark), read_table(spark, data_dir, "staff"))
    ).history()


@job
def versioned_staff_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's schema, partitioning and current size."""
    return _reopen_table(
        _overwrite_staff(_create_table(spark), read_table(spark, data_dir, "staff"))
    ).describe()


@job
def versioned_staff_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the active data files, then read only those files and aggregate by department."""
    table = _overwrite_staff(_create_table(spark), read_table(spark, data_dir, "staff"))
    manifest_path = f"{table.path}/manifest"
    table.write_manifest(manifest_path)
    by_dept = read_manifest(spark, manifest_path, table.commit().columns).groupBy(
        "dept"
    )
    return by_dept.agg(
        F.count("*").alias("n_rows"),
        F.sum("salary").alias("salary_sum"),
        F.count_distinct("file").alias("n_files"),
    )


@job
def versioned_staff_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite again with all staff, vacuum, and report the removed and readable row counts per version.

    The dry-run file list is saved alongside the table data as an audit record of what was deleted.
    """
    staff = read_table(spark, data_dir, "staff")
    commit_times = iter(COMMIT_TIMES)
    table = VersionedTable(
        spark,
        new_work_path(spark, "payroll"),
        clock=lambda: next(commit_times, CLEAN_UP_TIME),
    )
    _overwrite_staff(table, staff).overwrite(payroll(staff))
    write_files(table.expired_files(RETENTION), f"{table.path}/dry-run", "json")
    rows_removed = {
        commit.version: commit.rows_written for commit in table.vacuum(RETENTION)
    }

    def get_status(version: int) -> dict:
        try:
            return {"expired": False, "rows_readable": table.read(version).count()}
        except VersionNotFoundError:
            return {"expired": True, "rows_readable": None}

    report = [
        {
            "version": commit.version,
            "rows_removed": rows_removed.get(commit.version, 0),
            **get_status(commit.version),
        }
        for commit in table.commits()
    ]
    return from_records(
        spark,
        report,
        "version int, expired boolean, rows_removed bigint, rows_readable bigint",
    )


def _create_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, new_work_path(spark, "payroll"))


def _reopen_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, table.path)


def _load_staff(table: VersionedTable, staff: DataFrame) -> VersionedTable:
    table.create(payroll(early_staff(staff)), partition_by=["dept"])
    table.append(payroll(later_staff(staff)))
    return table


def _overwrite_staff(table: VersionedTable, staff: DataFrame) -> VersionedTable:
    _load_staff(table, staff).overwrite(payroll(later_staff(staff)))
    return table
