"""Batch ingestion of landing files. Loaders expect a ``raw_text`` column, from the standard table or ``read_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pipeworks.functions.text import is_blank
from pipeworks.operators.decoding import (
    decode_csv,
    decode_json,
    decode_json_arrays,
    infer_element_schema,
)
from pipeworks.operators.joins import lookup_join
from pipeworks.operators.quality import with_status
from pipeworks.operators.reshape import flatten_array, flatten_structs
from pipeworks.plans import job
from pipeworks.plans.people.records import (
    CAR_OWNER_SCHEMA,
    NAMED_PERSON_SCHEMA,
    PERSON_FIELDS,
    PERSON_SCHEMA,
    REQUIRED_FIELDS,
    read_landing_text,
)
from pipeworks.sources.files import store, write_split_by_label, write_files
from pipeworks.storage import checkpoint_to_parquet, new_work_path

PAY_FIELDS = ("name", "age", "salary")

_FLATTENED_COLUMN_RENAMES = {
    "nameextention_middlename": "middlename",
    "nameextention_suname": "surname",
    "cars_name": "carname",
    "cars_model": "carmodel",
}
_FLATTENED_PERSON_COLUMNS = ("id", "name", "middlename", "surname", "city", "country")


class MalformedFileError(ValueError):
    """Raised when a strict load encounters a line that does not conform to the schema."""


def write_with_quarantine(people: DataFrame, output: str) -> DataFrame:
    """Write parsed records partitioned by status and return all of them.

    Records missing an ID or name are quarantined in ``<output>/status=bad``; the rest go to ``<output>/status=good``.
    """
    return write_split_by_label(with_status(people, REQUIRED_FIELDS), output, "status")


def load_json_strict(
    lines: DataFrame, output: str, *, fail_fast: bool = False
) -> DataFrame:
    """Load files with no malformed JSON lines into ``<output>/people`` and return a status report for every file.

    With ``fail_fast``, any malformed line fails the entire load before any person records are written to the output.
    """
    lines = lines.withColumn("filled", ~is_blank(F.col("raw_text")))
    flagged_df = decode_json(lines, "raw_text", PERSON_SCHEMA, flag="malformed")
    parsed_df = checkpoint_to_parquet(
        flagged_df.select("file_name", *PERSON_FIELDS, "filled", "malformed")
    )

    has_malformed_line = F.bool_or(F.col("filled") & F.col("malformed"))
    file_statuses = parsed_df.groupBy("file_name").agg(
        F.when(has_malformed_line, "failed").otherwise("loaded").alias("status"),
        F.when(has_malformed_line, 0)
        .otherwise(F.count_if("filled"))
        .alias("rows_loaded"),
    )
    report_df = store(file_statuses, f"{output}/report")
    failed_files = report_df.filter(F.col("status") == "failed")
    if fail_fast and (failure := failed_files.first()):
        raise MalformedFileError(
            f"{failure.file_name} has a malformed line; see {output}/report"
        )
    valid_df = lookup_join(
        parsed_df.filter("filled"), failed_files, ["file_name"], "anti"
    )
    write_files(valid_df.select("file_name", *PERSON_FIELDS), f"{output}/people")
    return report_df


def load_pay_files(
    files: DataFrame,
    schema: StructType | None = None,
    share: float = 1.0,
    more_fields: Sequence[str] = (),
) -> DataFrame:
    """Explode each file's JSON array into one row per element, or emit one ``corrupt`` row if the file is malformed.

    ``PAY_FIELDS`` are returned as strings, while ``more_fields`` take their types from ``schema``. If no schema is
    given, it is inferred using ``share`` as the file sampling ratio. Fields missing from the schema are parsed as
    strings, as are ``PAY_FIELDS`` when inference samples only some of the files.
    """
    field_names = [*PAY_FIELDS, *more_fields]
    if schema is None:
        inferred_schema = infer_element_schema(
            files, "raw_text", share, names=field_names
        )
        schema = StructType(
            [
                field
                for field in inferred_schema
                if share >= 1 or field.name not in PAY_FIELDS
            ]
        )
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in field_names
    ]
    parsed_df = decode_json_arrays(
        files.select("file_name", "raw_text"), "raw_text", StructType(fields)
    )
    return parsed_df.withColumns(
        {name: F.col(name).cast("string") for name in PAY_FIELDS}
    )


@job
def people_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON lines, write valid and quarantined records separately, and return both with their raw text."""
    lines = read_landing_text(spark, data_dir, "json").drop("file_name")
    return write_with_quarantine(
        decode_json(lines, "raw_text", PERSON_SCHEMA),
        new_work_path(spark, "people_json"),
    )


@job
def people_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CSV lines on commas, write valid and quarantined records separately, and return both with raw text."""
    lines = read_landing_text(spark, data_dir, "csv").drop("file_name")
    return write_with_quarantine(
        decode_csv(lines, "raw_text", PERSON_SCHEMA, quoted=False),
        new_work_path(spark, "people_csv"),
    )


@job
def people_json_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each JSON file as a whole, and return its status and loaded row count."""
    return load_json_strict(
        read_landing_text(spark, data_dir, "json"),
        new_work_path(spark, "people_strict"),
    )


@job
def people_flatten_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each non-blank JSON line, promoting the nested middle name and surname to top-level columns."""
    lines = read_landing_text(spark, data_dir, "json").filter(
        ~is_blank(F.col("raw_text"))
    )
    people = flatten_structs(decode_json(lines, "raw_text", NAMED_PERSON_SCHEMA))
    return people.withColumnsRenamed(_FLATTENED_COLUMN_RENAMES).select(
        "record_id", *_FLATTENED_PERSON_COLUMNS
    )


@job
def people_flatten_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each JSON line's ``cars`` array into one flat row per car, with its array position and owner."""
    owners = decode_json(
        read_landing_text(spark, data_dir, "json"), "raw_text", CAR_OWNER_SCHEMA
    )
    cars = flatten_array(owners, "cars", "car_no").withColumnsRenamed(
        _FLATTENED_COLUMN_RENAMES
    )
    return cars.select(
        "record_id", "car_no", *_FLATTENED_PERSON_COLUMNS, "carname", "carmodel"
    )


@job
def pay_files_multiline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load names, ages and salaries from multiline JSON files as strings, since values may be quoted or unquoted."""
    return load_pay_files(read_landing_text(spark, data_dir, "json_array"))
