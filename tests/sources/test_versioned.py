from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pipeworks import storage
from pipeworks.sources.keyed import MIN_UPSERTS, KeyedTable
from pipeworks.sources.names import TableRegistry
from pipeworks.sources.versioned import (
    VersionedTable,
    VersionNotFoundError,
    read_manifest,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.inspecting import get_physical_plan

SCHEMA = "dept string, id int"
FIRST = [("007", 1), (None, 2)]
SECOND = [("a/b [c]", 3)]
THIRD = [("1", 4)]


class FakeClock:
    now = datetime(2024, 3, 1, tzinfo=UTC)

    def __call__(self) -> datetime:
        return self.now


def list_parquet_files(table: VersionedTable) -> set[str]:
    return {f"file:{file}" for file in Path(table.path).rglob("*.parquet")}


@pytest.fixture
def versioned(spark, table, tmp_path) -> VersionedTable:
    """Return a table with create, append and overwrite commits, all dated March 1."""
    versioned_table = VersionedTable(spark, f"{tmp_path}/table", FakeClock())
    versioned_table.create(table(SCHEMA, *FIRST), ["dept"], {"load": 1})
    versioned_table.append(
        table(SCHEMA, *SECOND).select("id", "dept"), {"load": 2, "other": "x"}
    )
    versioned_table.overwrite(table(SCHEMA, *THIRD))
    return versioned_table


def test_new_table_instance_can_read_every_version(spark, versioned):
    reader = VersionedTable(spark, versioned.path)
    assert reader.mark("load") == 2
    versioned.restore(0)
    for version, expected_rows in enumerate([FIRST, FIRST + SECOND, THIRD, FIRST]):
        assert_same_rows(reader.read(version), expected_rows)
    assert reader.commit().marks == {"load": 1}
    assert to_tuples(reader.history(limit=2).select("version", "operation")) == [
        (3, "RESTORE"),
        (2, "WRITE"),
    ]
    assert "PartitionFilters: [isnotnull(dept" in get_physical_plan(
        reader.read(1).filter("dept = '007'")
    )


def test_invalid_operations_raise(spark, table, versioned):
    with pytest.raises(FileExistsError):
        versioned.create(table(SCHEMA))
    with pytest.raises(ValueError, match="columns"):
        versioned.append(table("dept string, id string"))
    for version in (-1, 3):
        with pytest.raises(VersionNotFoundError):
            versioned.restore(version)
    with pytest.raises(VersionNotFoundError):
        VersionedTable(spark, f"{versioned.path}-missing").read()


def test_failed_commit_is_not_visible_to_readers(table, versioned, monkeypatch):
    files_before = list_parquet_files(versioned)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "publish", lambda *_: 1 / 0)
        versioned.append(table(SCHEMA, ("lost", 9)))
    assert_same_rows(versioned.read(), THIRD)

    versioned.append(table(SCHEMA, *SECOND))
    assert_same_rows(versioned.read(), THIRD + SECOND)
    assert len(
        list_parquet_files(versioned) - files_before
    ) == 2 and files_before < list_parquet_files(versioned)


def test_empty_version_is_readable(spark, table, versioned, tmp_path):
    assert versioned.overwrite(table(SCHEMA)).rows_written == 0
    versioned.write_manifest(f"{tmp_path}/manifest")
    assert versioned.read().isEmpty()
    assert read_manifest(
        spark, f"{tmp_path}/manifest", versioned.commit().columns
    ).isEmpty()


def test_manifest_lists_files_of_requested_version(spark, versioned, tmp_path):
    versioned.write_manifest(f"{tmp_path}/manifest", version=1)
    snapshot_df = read_manifest(
        spark, f"{tmp_path}/manifest", versioned.commit().columns
    )
    assert_same_rows(snapshot_df.drop("file"), FIRST + SECOND)


def test_vacuum_deletes_exactly_the_files_listed_by_dry_run(spark, versioned):
    versioned.clock.now += timedelta(days=7)
    assert versioned.expired_files().isEmpty() and versioned.vacuum() == []

    versioned.clock.now += timedelta(seconds=1)
    files_before = list_parquet_files(versioned)
    expired_files = {path for path, _ in to_tuples(versioned.expired_files())}
    assert len(expired_files) == 3 and list_parquet_files(versioned) == files_before
    assert [commit.version for commit in versioned.vacuum()] == [0, 1]
    assert (
        files_before - list_parquet_files(versioned) == expired_files
        and versioned.vacuum() == []
    )
    assert_same_rows(versioned.read(), THIRD)
    with pytest.raises(VersionNotFoundError, match="expired"):
        VersionedTable(spark, versioned.path).read(1)


def test_vacuum_expires_but_does_not_delete_files_from_earlier_run(spark, versioned):
    files_before = list_parquet_files(versioned)
    reopened_table = VersionedTable(spark, versioned.path)
    assert (
        reopened_table.vacuum() == [] and list_parquet_files(versioned) == files_before
    )
    assert reopened_table.expired_files().count() == 3
    with pytest.raises(VersionNotFoundError, match="expired"):
        reopened_table.read(0)


def test_converted_parquet_dataset_accepts_appends(spark, table, tmp_path):
    table(SCHEMA, *FIRST).write.partitionBy("dept").parquet(f"{tmp_path}/plain")
    converted_table = VersionedTable(spark, f"{tmp_path}/table")
    converted_table.convert(f"{tmp_path}/plain", "dept string")
    assert [commit.operation for commit in converted_table.commits()] == ["CONVERT"]
    converted_table.append(table(SCHEMA, *SECOND))
    assert_same_rows(converted_table.read().select("dept", "id"), FIRST + SECOND)


def test_keyed_table_keeps_highest_sequence_per_key_across_compactions(
    spark, table, tmp_path
):
    schema = "key string, seq int"
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], sequence="seq", max_upserts=2
    )
    keyed_table.start_with(table(schema, ("a", None), (None, 5), ("c", None)))
    keyed_table.upsert(table(schema, ("a", 9)))
    keyed_table.upsert(table(schema, ("a", 3), (None, 6)), {"batch": 1})
    keyed_table.upsert(table(schema, ("a", 4), ("b", 1)))
    keyed_table.start_with(table(schema, ("ignored", 0)))

    assert_same_rows(keyed_table.read(), [("a", 9), (None, 6), ("b", 1), ("c", None)])
    assert_same_rows(keyed_table.read(1), [("a", 9), (None, 5), ("c", None)])
    assert [commit.operation for commit in keyed_table.versions.commits()] == [
        "WRITE"
    ] * 3 + ["COMPACT", "WRITE"]
    assert (
        keyed_table.versions.mark("batch") == 1
        and keyed_table.versions.read_written(keyed_table.upserts()).count() == 5
    )


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    def make_df(num_rows: int):
        return spark.range(0, num_rows, 1, 1).withColumn("value", F.xxhash64("id"))

    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.start_with(make_df(20_000))
    for num_rows in [1] * (MIN_UPSERTS + 1) + [20_000]:
        assert keyed_table.versions.commit().base_version == 0
        keyed_table.upsert(make_df(num_rows))
    assert keyed_table.versions.commit().operation == "COMPACT"


def test_writes_one_file_per_partition_regardless_of_task_count(spark, tmp_path):
    df = spark.range(0, 1000, 1, 8).withColumn("dept", F.col("id") % 3)
    commit = VersionedTable(spark, str(tmp_path)).create(df, ["dept"])
    assert (commit.num_files, commit.rows_written) == (3, 1000)


def test_registered_tables_resolve_to_latest_or_pinned_version(spark, table, versioned):
    registry = TableRegistry()
    registry.register("now", versioned)
    registry.register("at_first", versioned, 0)
    VersionedTable(spark, versioned.path).append(table(SCHEMA, *SECOND))
    assert_same_rows(registry.sql("SELECT * FROM now"), THIRD + SECOND)
    registry.overwrite("now", "SELECT * FROM at_first")
    assert_same_rows(registry.sql("SELECT * FROM now"), FIRST)
    assert registry.history("now").count() == 5
    with pytest.raises(ValueError, match="cannot change"):
        registry.overwrite("at_first", "SELECT * FROM now")
