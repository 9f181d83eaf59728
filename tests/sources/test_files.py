from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pipeworks.plans.appliances import temperatures
from pipeworks.plans.cases.reports import read_report_files, cast_report_columns
from pipeworks.plans.people.files import (
    MalformedFileError,
    load_pay_files,
    load_json_strict,
)
from pipeworks.session import temporary_settings
from pipeworks.sources import exports, files
from pipeworks.sources.records import from_records
from tests.building import at
from tests.comparing import assert_same_rows, to_tuples
from tests.inspecting import get_physical_plan

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b|c",
    '"',
    '""',
    "l\nm",
    "l\r\nm",
    "\r",
    "\\",
    '\\"',
    "#",
    "é🌿",
    "null",
]
RUN_TIME = datetime(2024, 3, 2, 4, 5, 6)


def list_data_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


@pytest.mark.parametrize("file_format", ["avro", "csv", "json", "orc", "parquet"])
def test_edge_case_values_round_trip_in_every_format(table, tmp_path, file_format):
    df = table(
        "a string, b string, t timestamp",
        *product(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, [None, at("01:02:03.000004")]),
    )
    assert_same_rows(files.store(df, f"{tmp_path}/copy", file_format), df)


def test_from_records_infers_schema_or_accepts_empty_input_with_schema(spark):
    assert from_records(spark, [{"n": 1, "t": "a"}]).dtypes == [
        ("n", "bigint"),
        ("t", "string"),
    ]
    assert from_records(spark, [], "n int").isEmpty()


def test_type_mismatch_is_null_by_default_and_raises_in_failfast_mode(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"n": "one", "t": "a"}\n')
    assert to_tuples(
        files.read_files(spark, str(tmp_path), "json", "n int, t string")
    ) == [(None, "a")]
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD"):
        files.read_files(
            spark, str(tmp_path), "json", "n int, t string", mode="FAILFAST"
        ).collect()


@pytest.mark.parametrize("files_per_folder", [1, 3])
def test_partitioned_write_respects_file_count_and_supports_pruning(
    spark, tmp_path, files_per_folder
):
    archive_dir = tmp_path / "archive"
    df = spark.range(900).withColumn("day", F.col("id") % 4)
    files.write_partitioned(df, str(archive_dir), ["day"], "orc", files_per_folder)
    assert [len(list_data_files(archive_dir / f"day={day}")) for day in range(4)] == [
        files_per_folder
    ] * 4

    # Add a deliberately corrupt file to verify that other partitions are not read.
    list_data_files(archive_dir / "day=3")[0].with_name("part-damaged.orc").write_text(
        "not ORC"
    )
    partition_df = files.read_files(spark, str(archive_dir), "orc", "id bigint").filter(
        "day = 1"
    )
    assert (
        partition_df.count() == 225
        and "PartitionFilters: [isnotnull(day" in get_physical_plan(partition_df)
    )


def test_single_csv_export_writes_one_file_and_rejects_overwrite(table, tmp_path):
    df = table(
        "a string, n int", *zip(EDGE_CASE_STRINGS, range(len(EDGE_CASE_STRINGS)))
    )
    path = exports.export_single_csv(df, str(tmp_path), "report", RUN_TIME)
    assert [file.name for file in tmp_path.glob("[!.]*")] == [
        "report-20240302-040506.csv"
    ]
    assert_same_rows(files.read_delimited(df.sparkSession, path, df.schema), df)
    with pytest.raises(FileExistsError):
        exports.export_single_csv(df, str(tmp_path), "report", RUN_TIME)


def test_export_without_success_marker_publishes_nothing(spark, tmp_path):
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        with pytest.raises(OSError, match="did not complete"):
            exports.export_single_csv(spark.range(3), str(tmp_path), "report", RUN_TIME)
    assert list(tmp_path.iterdir()) == []


def test_ordered_lines_are_numbered_across_files_and_input_splits(spark, tmp_path):
    output_dir = tmp_path / "lines"
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"))
    exports.export_ordered_lines(
        df, str(output_dir), ["n"], F.col("n").cast("string"), files=5
    )
    assert len(list_data_files(output_dir)) == 5
    assert "".join(
        file.read_text() for file in list_data_files(output_dir)
    ).split() == [str(n) for n in range(5000)]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with temporary_settings(spark, small_split_conf):
        numbered_df = exports.read_numbered_lines(spark, str(output_dir))
        assert_same_rows(numbered_df, [(n + 1, str(n)) for n in range(5000)])
    assert_same_rows(
        numbered_df.filter("line_no > 0"), [(n + 1, str(n)) for n in range(5000)]
    )


@pytest.mark.parametrize("infer_schema", [False, True])
def test_temperature_uploads_are_read_from_csv(spark, tmp_path, infer_schema):
    lines = [
        "item,reading_date,temperature",
        "oven,2024-03-02,5",
        "oven,2024-03-01,-8",
        "fan,2024-03-01,1",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    readings_df = temperatures.read_uploaded_readings(
        spark, str(tmp_path), infer_schema=infer_schema
    )
    weekly_df = temperatures.compute_weekly_averages(readings_df).select(
        "item", "weekly_average"
    )
    assert_same_rows(weekly_df, [(None, 0), ("oven", -1), ("fan", 1)])
    weekend_df = temperatures.compute_weekday_averages(readings_df, ["Sat", "Sun"])
    assert_same_rows(weekend_df, [("oven", 5.0, None), ("fan", None, None)])
    warmest_df = temperatures.get_extreme_readings(readings_df, 1, highest=True)
    assert_same_rows(warmest_df.drop("day"), [("oven", 1, 5), ("fan", 1, 1)])


def test_case_reports_are_read_from_csv(spark, tmp_path):
    header = "sno,report_date,city,country,last_update,confirmed,deaths,recovered"
    (tmp_path / "cases.csv").write_text(
        f'{header}\n1,03/01/2024 10:00:00,"A, B",C,soon,"1,204", 2 ,\n'
    )
    typed_df = cast_report_columns(read_report_files(spark, str(tmp_path)))
    assert to_tuples(typed_df) == [(1, at("10:00"), "A, B", "C", None, None, 2, None)]


def test_strict_load_rejects_all_rows_of_malformed_file(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    # Both files are synthetic; the second has a deliberate type mismatch.
    (landing_dir / "good.json").write_text('{"id": 1}\n\n{"id": 2}\n')
    (landing_dir / "bad.json").write_text('{"id": 3}\n{"id": "4"}\n')
    lines_df = files.read_lines(spark, str(landing_dir))

    assert_same_rows(
        load_json_strict(lines_df, f"{tmp_path}/lenient").drop("file_name"),
        [("loaded", 2), ("failed", 0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lenient/people").select("id"), [(1,), (2,)]
    )
    with pytest.raises(MalformedFileError, match="bad.json"):
        load_json_strict(lines_df, f"{tmp_path}/strict", fail_fast=True)
    assert not (tmp_path / "strict" / "people").exists()


def test_pay_files_are_parsed_as_multiline_json(spark, tmp_path):
    (tmp_path / "pay.json").write_text("[{'name': 'a',\n 'age': 3},\n {'age': '04'}]")
    loaded_df = load_pay_files(files.read_lines(spark, str(tmp_path), whole_files=True))
    assert to_tuples(loaded_df.drop("file_name")) == [
        ("a", "3", None, False),
        (None, "04", None, False),
    ]


def test_empty_partitioned_write_preserves_columns(spark, table, tmp_path):
    files.write_partitioned(
        table("id int, day date"), f"{tmp_path}/empty", ["day"], "orc"
    )
    assert spark.sql(
        f"FROM {files.format_sql_file_source(f'{tmp_path}/empty', 'orc')} SELECT *"
    ).columns == ["id", "day"]


def test_output_file_count_is_configurable(spark, tmp_path):
    files.write_files(spark.range(0, 100, 1, 7), f"{tmp_path}/three", "json", files=3)
    assert len(list_data_files(tmp_path / "three")) == 3
    assert_same_rows(
        files.read_files(spark, f"{tmp_path}/three", "json", samplingRatio=0.5),
        spark.range(100),
    )
