from pathlib import Path
from unittest.mock import Mock

import pytest

from pipeworks import storage
from pipeworks.session import (
    get_shuffle_partitions,
    tune_shuffle_partitions,
    temporary_settings,
)
from tests.comparing import assert_same_rows


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert storage.get_shared_folder(mock_spark) == "hdfs:///shared"


def test_checkpoint_to_parquet_writes_to_shared_folder(spark):
    df = storage.checkpoint_to_parquet(spark.range(3))
    assert all(
        storage.get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
    assert_same_rows(df, [(0,), (1,), (2,)])


def test_cached_unpersists_on_exit(spark):
    with storage.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_managed_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("stays")
    with storage.ManagedFolder(spark, str(tmp_path), "scratch") as folder:
        (Path(folder.path) / "file").write_text("goes")
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    storage.publish(spark, f"{tmp_path}/entry", b"first")
    with pytest.raises(FileExistsError):
        storage.publish(spark, f"{tmp_path}/entry", b"second")
    assert storage.read_bytes(spark, f"{tmp_path}/entry") == b"first"


def test_temporary_settings_restores_config_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.pipeworks.example": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.pipeworks.example", None) is None


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 1 << 40)
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 1 << 40)
    assert get_shuffle_partitions(session) == 4096
