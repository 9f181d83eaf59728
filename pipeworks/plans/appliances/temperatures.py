"""Averages, rankings and window functions over appliance temperatures. Null items are grouped as one appliance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pipeworks.functions.numbers import truncated_quotient
from pipeworks.functions.parsing import parse_date
from pipeworks.functions.times import WEEKDAYS, week_start
from pipeworks.operators.ranking import top_per_group
from pipeworks.operators.reshape import pivot
from pipeworks.operators.windows import SplitWindow, with_band_sums
from pipeworks.plans import job
from pipeworks.sources.files import read_files
from pipeworks.sources.tables import SCHEMAS, read_table, with_row_id

NUM_LOWEST_READINGS = 3
NEIGHBOUR_DISTANCE, NO_NEIGHBOUR = 2, -1
BAND_BELOW, BAND_ABOVE = 10, 20


def read_uploaded_readings(
    spark: SparkSession, path: str, *, infer_schema: bool = False
) -> DataFrame:
    """Read CSV files with a header as input for this module's functions. Schema inference requires a second scan."""
    schema = None if infer_schema else SCHEMAS["appliance_readings"]
    return read_files(
        spark,
        path,
        "csv",
        schema,
        header=True,
        inferSchema=infer_schema,
        dateFormat="yyyy-MM-dd",
    )


def compute_weekly_averages(readings: DataFrame) -> DataFrame:
    """Compute the weekly mean temperature, truncated to an integer, across ``all`` appliances and per ``item``."""
    df = (
        _parse_reading_date(readings)
        .withColumn("week_start", week_start(F.col("day")))
        .dropna(subset="week_start")
    )
    mean = truncated_quotient(F.sum("temperature"), F.count("temperature")).cast("int")
    scope = F.when(F.grouping("item") == 1, "all").otherwise("item")
    grouped = df.groupingSets(
        [("week_start", "item"), ("week_start",)], "week_start", "item"
    )
    return grouped.agg(scope.alias("scope"), mean.alias("weekly_average")).select(
        "scope",
        "week_start",
        F.date_add("week_start", 7).alias("week_end"),
        "item",
        "weekly_average",
    )


def compute_weekday_averages(
    readings: DataFrame, weekdays: Sequence[str] = WEEKDAYS
) -> DataFrame:
    """Compute each appliance's mean temperature, pivoted into one column for each of ``weekdays``."""
    df = _parse_reading_date(readings).withColumn("weekday", F.dayname("day"))
    pivoted = pivot(
        df, ["item"], ["weekday"], "temperature", F.avg, [(day,) for day in weekdays]
    )
    return pivoted.toDF("item", *map(str.lower, weekdays))


def get_extreme_readings(
    readings: DataFrame, n: int, *, highest: bool = False
) -> DataFrame:
    """Return each appliance's ``n`` lowest or highest readings, breaking ties by earliest date."""
    order_by = [F.desc("temperature") if highest else F.asc("temperature"), "day"]
    ranked = top_per_group(
        _parse_reading_date(readings).dropna(subset="temperature"),
        ["item"],
        order_by,
        n,
    )
    return ranked.select("item", "place", "temperature", "day")


@job
def temperature_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per week (Thursday to Wednesday), overall and per appliance."""
    return compute_weekly_averages(read_table(spark, data_dir, "appliance_readings"))


@job
def temperature_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each appliance's mean temperature, with one column per day of the week."""
    return compute_weekday_averages(read_table(spark, data_dir, "appliance_readings"))


@job
def temperature_nth_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appliance's three lowest temperature readings."""
    return get_extreme_readings(
        read_table(spark, data_dir, "appliance_readings"), NUM_LOWEST_READINGS
    )


@job
def temperature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's rank and row number within its appliance, plus the appliance's min and max temperature."""
    return (
        _build_temperature_window(spark, data_dir)
        .rank("temp_rank", by=["temperature"])
        .row_number("temp_row")
        .whole_group("min_temp", F.min, F.col("temperature"))
        .whole_group("max_temp", F.max, F.col("temperature"))
        .result()
        .drop("tag")
    )


@job
def temperature_lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and lead temperatures (offset 2, default -1) within each appliance, ordered by temperature."""

    def build_lag_lead(window: WindowSpec) -> dict[str, Column]:
        return {
            "temp_lag": F.lag("temperature", NEIGHBOUR_DISTANCE, NO_NEIGHBOUR).over(
                window
            ),
            "temp_lead": F.lead("temperature", NEIGHBOUR_DISTANCE, NO_NEIGHBOUR).over(
                window
            ),
        }

    window = (
        _build_temperature_window(spark, data_dir)
        .row_number("temp_row")
        .nearby(NEIGHBOUR_DISTANCE, build_lag_lead)
    )
    return window.result().drop("tag")


@job
def temperature_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading at temperature t, count its appliance's readings in [t - 10, t + 20] and at or below t + 20."""
    readings = _parse_reading_date(read_table(spark, data_dir, "appliance_readings"))
    return with_band_sums(
        readings,
        ["item"],
        "temperature",
        BAND_BELOW,
        BAND_ABOVE,
        in_band="n_in_range",
        up_to="n_up_to",
    )


@job
def reading_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to each reading. IDs are generated independently per partition, so they have gaps."""
    readings = read_table(spark, data_dir, "appliance_readings")
    return readings.select(F.monotonically_increasing_id().alias("row_id"), "*")


def _parse_reading_date(readings: DataFrame) -> DataFrame:
    parsed_date = parse_date(F.col("reading_date").cast("string"))
    return readings.withColumn("reading_date", parsed_date).withColumnRenamed(
        "reading_date", "day"
    )


def _build_temperature_window(spark: SparkSession, data_dir: str) -> SplitWindow:
    readings = _parse_reading_date(
        with_row_id(read_table(spark, data_dir, "appliance_readings"), "tag")
    )
    return SplitWindow(readings, ["item"], ["temperature", "day", "tag"])
