"""Check the jobs' physical plans for unnecessary reads and shuffles."""

import re

import pytest

from pipeworks.plans import all_jobs
from pipeworks.plans.accounts.reports import get_account_operations
from pipeworks.plans.staff.addresses import join_addresses
from pipeworks.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.inspecting import get_physical_plan

MAX_SHUFFLES = {
    "account_last_operation": 1,
    "account_operation_types": 0,
    "address_rows_merge": 1,
    "case_reports_typed_load": 0,
    "daily_active_accounts_approx": 1,
    "name_city_set_operations": 1,
    "people_flatten_cars": 0,
    "person_change_classification": 2,
    "reading_row_ids": 0,
    "staff_fraction_sample": 0,
    "staff_pay_top_bottom": 0,
    "temperature_nth_lowest": 1,
    "temperature_weekday_pivot": 1,
}


@pytest.fixture
def plan_of(spark, generated_dir, without_broadcast):
    return lambda name: get_physical_plan(all_jobs()[name](spark, generated_dir))


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_stays_within_shuffle_limit_and_avoids_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= MAX_SHUFFLES[name]
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles", "has_window"),
    [
        ("pay_moving_average", 1, 2, True),
        ("temperature_lag_lead", 2, 3, True),
        ("trade_profit_running_ranks", 2, 3, True),
        ("pay_gap_to_max", 2, 4, False),
        ("busy_account_statements", 2, 5, False),
    ],
)
def test_skew_handling_limits_scans_and_shuffles(
    spark, scattered_dir, without_broadcast, name, scans, shuffles, has_window
):
    plan = get_physical_plan(all_jobs()[name](spark, scattered_dir))
    operators = re.findall(r"^\(\d+\) (Scan parquet|\w+)", plan, re.MULTILINE)
    assert (
        operators.count("Scan parquet") <= scans
        and operators.count("Exchange") <= shuffles
    )
    assert ("Window" in operators) == has_window


@pytest.mark.parametrize(
    "name",
    ["dept_country_grid", "phone_health_after_action", "temperature_range_counts"],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_broadcast_is_not_forced_for_unbounded_tables(plan_of):
    assert "Broadcast" not in plan_of("city_activity_report")


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<report_date:string,confirmed:string>" in plan_of(
        "case_weekly_average"
    )
    pay_gap_plan = plan_of("pay_gap_to_max")
    assert (
        "EqualTo(operation,credit)" in pay_gap_plan and "holder_id" not in pay_gap_plan
    )


def test_account_filter_is_pushed_down_to_scan(spark, awkward_dir):
    operations_df = get_account_operations(
        read_table(spark, awkward_dir, "account_ops"), "a"
    )
    assert operations_df.count() == 6 and "EqualTo(accno,a)" in get_physical_plan(
        operations_df
    )


@pytest.mark.parametrize(
    ("how", "sides"),
    [
        ("inner", ["both"]),
        ("left", ["both", "staff_only"]),
        ("right", ["both", "address_only"]),
    ],
)
def test_address_joins_match_filtered_full_outer_join(spark, awkward_dir, how, sides):
    tables = [read_table(spark, awkward_dir, name) for name in ("staff", "addresses")]
    full_join_df = join_addresses(*tables)
    assert_same_rows(
        join_addresses(*tables, how), full_join_df.filter(full_join_df.side.isin(sides))
    )
