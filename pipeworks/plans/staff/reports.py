"""Aggregations, derived columns and ad hoc queries over employee data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.functions.numbers import rounded_quotient
from pipeworks.functions.parsing import parse_date
from pipeworks.functions.text import split_part
from pipeworks.operators.aggregates import (
    aggregate_subtotals,
    summarize_columns,
    compute_group_statistics,
)
from pipeworks.operators.ranking import top_rows
from pipeworks.operators.reshape import count_combinations, unpivot
from pipeworks.operators.sets import labelled_union
from pipeworks.operators.views import session_view, shared_view
from pipeworks.plans import job
from pipeworks.sources.tables import read_table
from pipeworks.storage import make_unique_name

PAY_TOP_N = 3

HIGH_SALARY_NAME_MATCH_SQL = """
SELECT id, name, age, salary, CAST(age * 1.25 AS DECIMAL(24, 2)) AS new_age
FROM (SELECT * FROM {employees} WHERE salary > 5100)
WHERE (name LIKE 'S%' OR name LIKE '%n' OR name LIKE '%th%')
  AND name IN (SELECT /*+ REBALANCE */ DISTINCT name FROM {colleagues} WHERE age > 31)
"""


@job
def staff_pay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per department: counts, sums, min, max, mean, dispersion, skewness and kurtosis."""
    rename_map = {
        "n_values": "n_salaries",
        "min_value": "min_salary",
        "max_value": "max_salary",
        "mean": "mean_salary",
    }
    return compute_group_statistics(
        read_table(spark, data_dir, "staff"), ["dept"], "salary"
    ).withColumnsRenamed(rename_map)


@job
def staff_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of age and salary in a single scan."""
    return summarize_columns(read_table(spark, data_dir, "staff"), ["age", "salary"])


@job
def staff_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and total age by city and country, with city subtotals and a grand total."""
    return _aggregate_by_geography(read_table(spark, data_dir, "staff"), cube=False)


@job
def staff_geography_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube headcount and total age by city and country, with subtotals for each dimension and a grand total."""
    return _aggregate_by_geography(read_table(spark, data_dir, "staff"), cube=True)


@job
def dept_country_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount for every department and country combination, including zero counts."""
    return count_combinations(
        read_table(spark, data_dir, "staff"), "dept", "country", "headcount"
    )


@job
def staff_pay_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three employees by salary, breaking ties by ascending id."""
    salaries = (
        read_table(spark, data_dir, "staff")
        .select("id", "name", "salary")
        .filter(F.col("salary").isNotNull())
    )
    rankings = {
        side: top_rows(salaries, [sort_order("salary"), "id"], PAY_TOP_N).select(
            "place", *salaries.columns
        )
        for side, sort_order in (("top", F.desc), ("bottom", F.asc))
    }
    return labelled_union("side", rankings)


@job
def staff_incomplete_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees left by each ``dropna`` rule: any null, all nulls, or a null in name or age."""
    staff = read_table(spark, data_dir, "staff").select("id", "name", "age", "salary")
    null_check_cols = ["name", "age", "salary"]
    results_by_rule = {
        "any": staff.dropna("any", subset=null_check_cols),
        "all": staff.dropna("all", subset=null_check_cols),
        "subset": staff.dropna("any", subset=["name", "age"]),
    }
    return labelled_union("rule", results_by_rule)


@job
def staff_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot age and salary into two rows per employee."""
    return unpivot(
        read_table(spark, data_dir, "staff"), ["id", "name"], ["age", "salary"]
    )


@job
def staff_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive name variants, a label and the salary-to-age ratio for each employee."""
    name = F.col("name")
    return read_table(spark, data_dir, "staff").select(
        "id",
        F.length(name).alias("name_length"),
        F.upper(name).alias("name_upper"),
        F.lower(name).alias("name_lower"),
        F.translate(name, "k", "x").alias("name_swapped"),
        split_part(name, " ", 1).alias("second_word"),
        F.concat_ws("  ", name, "dob").alias("label"),
        rounded_quotient(F.col("salary"), F.col("age")).alias("pay_per_age"),
    )


@job
def staff_birth_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, format and offset each employee's birth date. Invalid dates yield null in every derived column."""
    birth_dates = read_table(spark, data_dir, "staff").select(
        "id", parse_date(F.col("dob")).alias("birth_date")
    )
    return birth_dates.withColumns(
        {
            "birth_text": F.date_format("birth_date", "yyyy-dd-MM"),
            "weekday": F.dayname("birth_date"),
            "plus_15_days": F.date_add("birth_date", 15),
            "minus_15_days": F.date_sub("birth_date", 15),
            "plus_6_months": F.add_months("birth_date", 6),
        }
    )


@job
def staff_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query session and global temp views for high earners who share a name with an employee over 31."""
    staff = read_table(spark, data_dir, "staff")
    view_name = make_unique_name("staff")
    with session_view(staff, view_name) as employees, shared_view(
        staff, view_name
    ) as colleagues:
        return spark.sql(
            HIGH_SALARY_NAME_MATCH_SQL.format(
                employees=employees, colleagues=colleagues
            )
        )


def _aggregate_by_geography(staff: DataFrame, cube: bool) -> DataFrame:
    return aggregate_subtotals(
        staff, ["city", "country"], cube=cube, headcount=F.lit(1), age_sum=F.col("age")
    )
