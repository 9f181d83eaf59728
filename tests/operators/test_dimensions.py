import random
from datetime import date, timedelta

import pytest

from pipeworks.operators.dimensions import (
    OPEN_END_DATE,
    classify_changes,
    scd1_merge,
    scd2_initial,
    scd2_merge,
)
from pipeworks.plans.people.dimension import apply_pending_changes, merge_history
from pipeworks.sources.tables import SCHEMAS
from pipeworks.sources.versioned import VersionedTable
from tests import by_hand
from tests.comparing import assert_same_rows, to_tuples

PERSON_SCHEMA = "id bigint, name string, city string"
START, TODAY = date(2020, 1, 1), date(2024, 3, 2)


@pytest.fixture
def current(table):
    return table(PERSON_SCHEMA, (1, "Ann", "Oslo"), (2, "Bo", None), (3, "Cy", "Rome"))


@pytest.fixture
def delta(table):
    return table(PERSON_SCHEMA, (2, "Bo", None), (3, "Cy", None), (4, None, None))


def test_classify_changes_uses_null_safe_equality(current, delta):
    classified_df = classify_changes(current, delta, ["id"]).select(
        "id", "change_type", "in_delta"
    )
    assert_same_rows(
        classified_df,
        [
            (1, "unchanged", False),
            (2, "unchanged", True),
            (3, "changed", True),
            (4, "new", True),
        ],
    )


def test_scd1_merge_is_idempotent(current, delta):
    merged_df = scd1_merge(current, delta, ["id"])
    assert_same_rows(
        merged_df,
        [(1, "Ann", "Oslo"), (2, "Bo", None), (3, "Cy", None), (4, None, None)],
    )
    assert_same_rows(scd1_merge(merged_df, delta, ["id"]), merged_df)


def test_scd2_merge_expires_old_version_and_inserts_new_version(current, delta):
    expected = [
        (1, "Ann", "Oslo", START, OPEN_END_DATE, "Y"),
        (2, "Bo", None, START, OPEN_END_DATE, "Y"),
        (3, "Cy", "Rome", START, TODAY, "N"),
        (3, "Cy", None, TODAY, OPEN_END_DATE, "Y"),
        (4, None, None, TODAY, OPEN_END_DATE, "Y"),
    ]
    assert_same_rows(
        scd2_merge(scd2_initial(current, START), delta, ["id"], TODAY), expected
    )


def test_merge_history_rerun_creates_no_new_commit(spark, tmp_path, current, delta):
    def run_merge(changes_df) -> list[tuple]:
        target = VersionedTable(spark, str(tmp_path))
        return to_tuples(
            merge_history(target, scd2_initial(current, START), changes_df, TODAY)
        )

    assert_same_rows(run_merge(delta), run_merge(delta))
    assert VersionedTable(spark, str(tmp_path)).commit().version == 0
    assert len(run_merge(current)) == 6


@pytest.mark.parametrize("large_deltas", [False, True])
def test_backfill_matches_daily_merges_regardless_of_batching(
    spark, table, tmp_path, request, large_deltas
):
    if large_deltas:
        request.getfixturevalue("without_broadcast")
    rng = random.Random(2)

    def generate_attributes() -> tuple:
        return rng.choice(["a", None]), rng.choice(["x", ""])

    dimension_rows = [
        (
            key,
            *generate_attributes(),
            START + timedelta(version),
            OPEN_END_DATE,
            rng.choice("YYN"),
        )
        for key in range(60)
        for version in range(rng.randrange(4))
    ]
    change_rows = [
        (
            change_id,
            TODAY + timedelta(rng.randrange(5)),
            rng.choice([None, *range(80)]),
            *generate_attributes(),
        )
        for change_id in range(400)
    ]
    initial_df = table(SCHEMAS["person_dim"], *dimension_rows)
    changes_df = table(SCHEMAS["person_changes"], *change_rows)
    expected = by_hand.replay_history(dimension_rows, change_rows)
    assert_same_rows(
        apply_pending_changes(
            VersionedTable(spark, f"{tmp_path}/at-once"), initial_df, changes_df
        ),
        expected,
    )

    apply_pending_changes(
        VersionedTable(spark, f"{tmp_path}/resumed"),
        initial_df,
        changes_df.filter(changes_df.change_date <= TODAY + timedelta(1)),
    )
    resumed_table = VersionedTable(spark, f"{tmp_path}/resumed")
    for _ in range(2):
        assert_same_rows(
            apply_pending_changes(
                resumed_table, initial_df, changes_df, days_per_commit=2
            ),
            expected,
        )
        assert resumed_table.commit().version == 2
