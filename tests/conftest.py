from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from pipeworks.session import build_session, temporary_settings
from tests.awkward_tables import write_edge_case_tables
from tests.building import make_dataframe
from tests.scattered_tables import write_multi_file_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving and a half-hour offset exposes results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("pipeworks tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def generated_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def scattered_dir(spark, generated_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("scattered")
    write_multi_file_tables(Path(generated_dir), output_dir)
    return str(output_dir)


@pytest.fixture(params=["generated_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""

    def build_df(schema: str, *rows: tuple) -> DataFrame:
        return make_dataframe(spark, schema, rows)

    return build_df


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins and AQE shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
