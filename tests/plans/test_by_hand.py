"""Check jobs with binary, iterative, runtime-measured or random results against plain Python reference logic."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from pipeworks.plans import all_jobs
from tests import by_hand
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    to_tuples,
)
from tests.plans.test_against_sql import get_job_sql

JOBS = all_jobs()
IS_EARLY = "coalesce(hired_on < DATE '2022-01-01', false)"


@pytest.fixture(params=["generated_dir", "awkward_dir", "scattered_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def stored(data_dir: str, statement: str) -> list[tuple]:
    return to_tuples(query_duckdb(data_dir, statement))


def actions_by_batch(data_dir: str) -> list[tuple[int, list[tuple]]]:
    batches = defaultdict(list)
    statement = (
        "SELECT phone_id, ts, action, batch_no FROM phone_events WHERE feed = 'actions'"
    )
    for *row, batch_no in stored(data_dir, statement):
        batches[batch_no].append(row)
    return sorted(batches.items())


def test_every_job_has_reference_sql_or_python_test():
    assert [
        name
        for name, job in JOBS.items()
        if not get_job_sql(job) and f"test_{name}" not in globals()
    ] == []


def test_people_avro_publish(spark, data_dir):
    parsed_people_sql = get_job_sql(JOBS["people_json_quarantine"])
    people = stored(
        data_dir,
        f"SELECT record_id, id, name, country, city FROM ({parsed_people_sql})",
    )
    expected = [
        (record_id, person[1], by_hand.encode_avro_record(person).hex().upper())
        for record_id, *person in people
    ]
    assert_same_rows(JOBS["people_avro_publish"](spark, data_dir), expected)


def test_people_avro_consume(spark, data_dir):
    messages = stored(data_dir, "SELECT msg_id, payload FROM person_avro")
    people = {msg_id: by_hand.read_avro_person(payload) for msg_id, payload in messages}
    expected = [
        (msg_id, person is not None, *(person or [None] * 4))
        for msg_id, person in people.items()
    ]
    assert_same_rows(JOBS["people_avro_consume"](spark, data_dir), expected)


def test_person_scd2_daily_replay(spark, data_dir):
    expected = by_hand.replay_history(
        stored(data_dir, "FROM person_dim"), stored(data_dir, "FROM person_changes")
    )
    assert_same_rows(JOBS["person_scd2_daily_replay"](spark, data_dir), expected)


def test_phone_action_dedup(spark, data_dir):
    allowed_actions, watermark = {}, datetime.min
    for _, rows in actions_by_batch(data_dir):
        batch_actions = defaultdict(set)
        for phone_id, ts, action in rows:
            if ts and ts > watermark:
                batch_actions[phone_id, ts].add(action)
        allowed_actions = batch_actions | allowed_actions
        watermark = max(
            [watermark, *(ts - timedelta(hours=6) for _, ts in batch_actions)]
        )

    deduplicated_rows = to_tuples(JOBS["phone_action_dedup"](spark, data_dir))
    assert_same_rows([row[:2] for row in deduplicated_rows], allowed_actions)
    assert all(
        action in allowed_actions[phone_id, ts]
        for phone_id, ts, action in deduplicated_rows
    )


def test_stream_progress_report(spark, data_dir):
    expected, state_keys = [], set()
    for batch_no, rows in actions_by_batch(data_dir):
        updated_keys = {
            ((ts - datetime.min) // timedelta(minutes=10), action)
            for _, ts, action in rows
            if ts
        }
        state_keys |= updated_keys
        expected.append((batch_no, len(rows), len(updated_keys), len(state_keys)))

    report = to_tuples(JOBS["stream_progress_report"](spark, data_dir))
    assert_same_rows([row[:4] for row in report], expected)
    for *_, input_rate, processing_rate, is_lagging in report:
        assert (
            input_rate >= 0
            and processing_rate > 0
            and is_lagging == (input_rate > processing_rate)
        )


def test_daily_active_accounts_approx(spark, data_dir):
    exact_rows = stored(
        data_dir,
        "SELECT posted_on, count(*), count(DISTINCT accno) FROM account_ops GROUP BY 1 ORDER BY 1",
    )
    approx_rows = sorted(
        to_tuples(JOBS["daily_active_accounts_approx"](spark, data_dir))
    )
    for (*expected_fields, exact_count), (*actual_fields, approx_count) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert expected_fields == actual_fields and abs(
            approx_count - exact_count
        ) <= max(2, 0.2 * exact_count)


def test_reading_row_ids(spark, data_dir):
    rows = to_tuples(JOBS["reading_row_ids"](spark, data_dir))
    assert len({row[0] for row in rows if row[0] >= 0}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows], stored(data_dir, "FROM appliance_readings")
    )


def test_trade_partition_tags(spark, data_dir):
    rows = to_tuples(JOBS["trade_partition_tags"](spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        stored(data_dir, "SELECT msg_id, strlen(payload) FROM trade_messages"),
    )
    partition_sizes = Counter(row[2] for row in rows)
    assert_same_rows(
        [row[2:] for row in rows],
        [(tag, i + 1) for tag, size in partition_sizes.items() for i in range(size)],
    )


def test_staff_fraction_sample(spark, data_dir):
    staff = set(stored(data_dir, "SELECT id, name, salary FROM staff"))
    sampled_rows = to_tuples(JOBS["staff_fraction_sample"](spark, data_dir))
    assert {row[1:4] for row in sampled_rows} <= staff
    assert {row[4] for row in sampled_rows if row[0] == "without"} == {1}
    for method in ("with", "without"):
        assert abs(
            sum(row[4] for row in sampled_rows if row[0] == method) - 0.6 * len(staff)
        ) <= 4 * math.sqrt(len(staff))


def test_staff_fixed_size_sample(spark, data_dir):
    sampled_rows = to_tuples(JOBS["staff_fixed_size_sample"](spark, data_dir))
    assert_same_rows(
        [row[:2] for row in sampled_rows],
        [(method, n) for method in ("with", "without") for n in range(1, 6)],
    )
    assert {row[2:] for row in sampled_rows} <= set(
        stored(data_dir, "SELECT id, name, salary FROM staff")
    )
    assert len({row[2] for row in sampled_rows if row[0] == "without"}) == 5


def test_staff_random_split(spark, data_dir):
    rows = to_tuples(JOBS["staff_random_split"](spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        stored(data_dir, "SELECT id, name, salary FROM staff"),
    )
    assert all(
        0 <= draw < 1 and split_no == (1 if draw < 0.2 else 2)
        for *_, draw, split_no in rows
    )
    assert abs(sum(row[4] == 1 for row in rows) - 0.2 * len(rows)) <= 2 * math.sqrt(
        len(rows)
    )


def test_versioned_staff_history(spark, data_dir):
    ((early_hire_count, later_hire_count),) = stored(
        data_dir, f"SELECT count_if({IS_EARLY}), count_if(NOT {IS_EARLY}) FROM staff"
    )
    history = sorted(to_tuples(JOBS["versioned_staff_history"](spark, data_dir)))
    assert [row[:5] for row in history] == [
        (0, "WRITE", "ErrorIfExists", None, early_hire_count),
        (1, "WRITE", "Append", 0, later_hire_count),
        (2, "WRITE", "Overwrite", 1, later_hire_count),
    ]
    assert all(file_count > 0 and size > 0 for *_, file_count, size, _ in history)
    assert history[0][-1] <= history[1][-1] <= history[2][-1]


def test_versioned_staff_describe(spark, data_dir):
    ((later_hire_count,),) = stored(
        data_dir, f"SELECT count(*) FROM staff WHERE NOT {IS_EARLY}"
    )
    columns = [
        ("id", "string"),
        ("name", "string"),
        ("age", "bigint"),
        ("salary", "bigint"),
        ("dept", "string"),
    ]
    expected = [
        (name, position, dtype, name == "dept", 2, later_hire_count)
        for position, (name, dtype) in enumerate(columns, start=1)
    ]
    description = to_tuples(JOBS["versioned_staff_describe"](spark, data_dir))
    assert [row[:6] for row in description] == expected
    assert all(file_count > 0 and size > 0 for *_, file_count, size in description)


def test_versioned_staff_manifest(spark, data_dir):
    manifest_df = JOBS["versioned_staff_manifest"](spark, data_dir)
    expected_sql = f"""
        SELECT nullif(dept, '') AS dept, count(*) AS n_rows, CAST(sum(salary) AS BIGINT) AS salary_sum
        FROM staff WHERE NOT {IS_EARLY} GROUP BY 1
    """
    assert_matches_sql(
        manifest_df.filter("n_files >= 1").drop("n_files"), data_dir, expected_sql
    )
