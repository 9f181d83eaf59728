from datetime import date

import pytest

from pipeworks.plans.accounts.facts import (
    ReferentialIntegrityError,
    check_referential_integrity,
    load_dimension,
    load_facts,
)
from pipeworks.sources.versioned import VersionedTable
from tests.building import at
from tests.comparing import assert_same_rows

PERSONS = "id bigint, s_dt date, e_dt date"
OPERATIONS = "op_id bigint, holder_id bigint, amount int, op_time timestamp"
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
OPEN = date(9999, 12, 31)


def test_rerun_preserves_surrogate_keys_and_does_not_duplicate_facts(
    spark, table, tmp_path
):
    dimension_table, fact_table = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("persons", "facts")
    )
    operations = [
        (1, 5, 10, at("23:59", "2024-02-29")),
        (2, 5, 20, at("00:00")),
        (3, 9, 30, at("00:00")),
    ]
    batches = [
        ([(5, JANUARY, OPEN), (7, JANUARY, OPEN)], operations[:1]),
        ([(1, JANUARY, OPEN), (5, JANUARY, MARCH), (5, MARCH, OPEN)], operations * 2),
    ]
    for person_rows, operation_rows in batches:
        load_dimension(table(PERSONS, *person_rows), dimension_table)
        load_facts(table(OPERATIONS, *operation_rows), dimension_table, fact_table)
    expected_versions = [
        (5, JANUARY, MARCH, 1),
        (7, JANUARY, OPEN, 2),
        (1, JANUARY, OPEN, 3),
        (5, MARCH, OPEN, 4),
    ]
    assert_same_rows(dimension_table.read(), expected_versions)
    assert_same_rows(
        fact_table.read().select("op_id", "person_key"), [(1, 1), (2, 4), (3, None)]
    )


@pytest.mark.parametrize("keys", [[], [(1,), (1,)]])
def test_referential_integrity_rejects_missing_or_duplicate_dimension_keys(table, keys):
    with pytest.raises(ReferentialIntegrityError):
        check_referential_integrity(
            table("person_key bigint", (1,), (None,)), table("person_key bigint", *keys)
        )
