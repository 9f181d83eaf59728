"""Create DataFrames from in-memory data, such as a dictionary or a list of commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str | None = None
) -> DataFrame:
    """Create a DataFrame from ``records``, inferring ``schema`` if omitted. Empty input needs an explicit schema.

    The rows are passed as an Arrow table, so Spark knows their size and needs no Python worker to read them.
    """
    if schema is None:
        return spark.createDataFrame(pa.Table.from_pylist(list(records)))
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
