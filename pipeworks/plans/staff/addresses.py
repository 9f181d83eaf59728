"""Consolidate partial address records and join them to employees by name."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.operators.aggregates import merge_sparse_rows, aggregate_strings
from pipeworks.operators.joins import lookup_join, salted_join
from pipeworks.operators.sets import reconcile
from pipeworks.plans import job
from pipeworks.sources.exports import export_single_csv
from pipeworks.sources.files import read_delimited, write_split_by_label
from pipeworks.sources.tables import read_table
from pipeworks.storage import new_work_path


def join_addresses(
    staff: DataFrame, addresses: DataFrame, how: str = "full"
) -> DataFrame:
    """Join on name (``inner``, ``left``, ``right`` or ``full``), adding a ``side`` column with each row's source."""
    employees = staff.select(F.col("id").alias("staff_id"), "name", "salary")
    joined_df = salted_join(
        employees, addresses.select("row_no", "name", "city"), ["name"], how
    )
    side = (
        F.when(F.isnull("row_no"), "staff_only")
        .when(F.isnull("staff_id"), "address_only")
        .otherwise("both")
    )
    return joined_df.select(
        "staff_id", "row_no", side.alias("side"), "name", "salary", "city"
    )


@job
def staff_address_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of employees and addresses on name."""
    return join_addresses(
        read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "addresses")
    )


@job
def staff_address_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees with and without a matching address separately, and return both sets."""
    address_names = (
        read_table(spark, data_dir, "addresses")
        .select("name")
        .distinct()
        .withColumn("has_address", F.lit(True))
    )
    staff = read_table(spark, data_dir, "staff").select("id", "name", "salary")
    flagged_df = lookup_join(staff, address_names, ["name"]).fillna(
        {"has_address": False}
    )
    return write_split_by_label(
        flagged_df, new_work_path(spark, "staff_addresses"), "has_address"
    )


@job
def name_city_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union, intersection and difference of the (name, city) pairs in staff and addresses."""
    return reconcile(
        *(
            read_table(spark, data_dir, table).select("name", "city")
            for table in ("staff", "addresses")
        )
    )


@job
def address_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial addresses into one row per name and age, taking the first non-null city, state and country."""
    return merge_sparse_rows(
        read_table(spark, data_dir, "addresses"), ["name", "age"], "row_no"
    )


@job
def address_city_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cities for each name into sorted, pipe-delimited lists, with and without duplicates."""
    city_lists = aggregate_strings(
        read_table(spark, data_dir, "addresses"), ["name"], "city", "|"
    )
    return city_lists.toDF("name", "city_list", "city_set", "n_cities", "n_distinct")


@job
def single_csv_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export row and distinct city counts by country and state to a single named CSV file, then read it back."""
    regions = read_table(spark, data_dir, "addresses").groupBy("country", "state")
    report = regions.agg(
        F.count("*").alias("n_rows"), F.count_distinct("city").alias("n_cities")
    )
    csv_path = export_single_csv(
        report, new_work_path(spark, "deliveries"), "regions", datetime.now(UTC)
    )
    return read_delimited(spark, csv_path, report.schema)
