"""Input tables for the corpus jobs, each stored as ``<name>.parquet`` in a shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipeworks.sources import tables

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": tables.SCHEMAS["documents"],
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, toxic bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(tables.table_path(data_dir, name))
