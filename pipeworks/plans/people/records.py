"""Schemas for person records in raw files and messages."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.sources.tables import read_table

PERSON_FIELDS = ("id", "name", "city", "country")
REQUIRED_FIELDS = ("id", "name")

PERSON_SCHEMA = "id bigint, name string, city string, country string"
# The misspelled nested field names match what upstream producers send.
NAMED_PERSON_SCHEMA = (
    f"{PERSON_SCHEMA}, nameextention struct<middlename: string, suname: string>"
)
CAR_OWNER_SCHEMA = (
    f"{NAMED_PERSON_SCHEMA}, cars array<struct<name: string, model: bigint>>"
)

PERSON_AVRO_SCHEMA = resources.files(__package__) / "person.avsc"


def read_landing_text(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    """Return ``record_id``, ``file_name`` and ``raw_text`` for landing files in the given format."""
    return (
        read_table(spark, data_dir, "person_records")
        .filter(F.col("file_format") == file_format)
        .drop("file_format")
    )
