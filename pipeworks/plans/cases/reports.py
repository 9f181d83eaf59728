"""Type casting and time-window averages for raw case reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.functions.numbers import rounded_quotient
from pipeworks.functions.parsing import parse_integer, parse_timestamp
from pipeworks.functions.times import SECONDS_PER_DAY, floor_time, utc_date, week_start
from pipeworks.operators.aggregates import aggregate_time_windows
from pipeworks.operators.decoding import select_evaluated_once
from pipeworks.operators.ranking import top_per_group
from pipeworks.plans import job
from pipeworks.sources.files import read_files
from pipeworks.sources.tables import SCHEMAS, read_table

TIME_PATTERN = "MM/dd/yyyy HH:mm:ss"
TOP_COUNTRIES = 3


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reports from CSV files with a header, keeping all columns as strings for ``cast_report_columns``."""
    return read_files(
        spark, path, "csv", SCHEMAS["case_reports"], header=True, escape='"'
    )


def cast_report_columns(raw_reports: DataFrame) -> DataFrame:
    """Cast the columns to their target types. Invalid values become null without affecting the rest of the row."""
    return raw_reports.withColumns(
        {
            "sno": parse_integer(F.col("sno")),
            **{
                name: parse_timestamp(F.col(name), TIME_PATTERN)
                for name in ("report_date", "last_update")
            },
            **{
                name: parse_integer(F.col(name), "int")
                for name in ("confirmed", "deaths", "recovered")
            },
        }
    )


def average_confirmed(
    reports: DataFrame, days: int, every: int | None = None
) -> DataFrame:
    """Average confirmed cases per typed report over windows of ``days`` days, optionally sliding by ``every`` days.

    Reports are pre-aggregated by day, so overlapping windows replicate daily totals rather than individual reports.
    """
    df = select_evaluated_once(
        reports,
        day=floor_time(F.col("report_date"), SECONDS_PER_DAY),
        confirmed=F.col("confirmed"),
    )
    daily_totals = df.groupBy("day").agg(
        F.sum("confirmed").alias("total"), F.count("confirmed").alias("n")
    )
    total, report_count = F.sum("total"), F.sum("n")
    return aggregate_time_windows(
        daily_totals,
        "day",
        f"{days} days",
        slide=f"{every or days} days",
        avg_confirmed=F.try_divide(total, report_count),
        cases=rounded_quotient(total, report_count),
    )


@job
def case_reports_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reports with typed columns, keeping duplicates and embedded header rows."""
    return cast_report_columns(read_table(spark, data_dir, "case_reports"))


@job
def case_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average confirmed cases per report for each week (Thursday to Wednesday)."""
    return average_confirmed(case_reports_typed_load(spark, data_dir), days=7)


@job
def case_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average confirmed cases per report over a two-week window that slides every three days."""
    return average_confirmed(case_reports_typed_load(spark, data_dir), days=14, every=3)


@job
def case_weekly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top three countries by average confirmed cases. Ties share a rank and are all kept."""
    reports = select_evaluated_once(
        case_reports_typed_load(spark, data_dir),
        week_start=week_start(utc_date(F.col("report_date"))),
        country=F.col("country"),
        confirmed=F.col("confirmed"),
    )
    weekly_averages = (
        reports.dropna()
        .groupBy("week_start", "country")
        .agg(F.avg("confirmed").alias("avg_confirmed"))
    )
    order_by = [F.desc("avg_confirmed")]
    return top_per_group(
        weekly_averages,
        ["week_start"],
        order_by,
        TOP_COUNTRIES,
        "country_rank",
        keep_ties=True,
    )
