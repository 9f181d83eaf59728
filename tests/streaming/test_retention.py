"""Tests that long-running jobs keep their storage and state bounded."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pipeworks.plans.accounts.balances import start_balances
from pipeworks.plans.cloud.sql import SERVICE_USAGE_STREAM_REPORT
from pipeworks.plans.cloud.usage import start_service_usage
from pipeworks.plans.words.counts import start_word_count, word_table
from pipeworks.sources.keyed import MIN_UPSERTS
from pipeworks.sources.tables import SCHEMAS
from pipeworks.sources.versioned import VersionedTable, VersionNotFoundError
from pipeworks.streaming.runs import RunConfig, await_batch
from tests.awkward_tables import ROWS
from tests.building import at
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.streaming.feeding import StreamHarness


@pytest.mark.parametrize(
    ("changes_only", "batches", "most_copies"), [(False, 6, 1), (True, 20, MIN_UPSERTS)]
)
def test_storage_size_stays_bounded(
    spark, tmp_path, changes_only, batches, most_copies
):
    harness = StreamHarness(spark, tmp_path, "text string")
    output_sizes = []
    run_config = RunConfig(
        harness.checkpoint,
        "0 seconds",
        settings={"spark.sql.shuffle.partitions": "1"},
        retention=timedelta(0),
    )
    query = start_word_count(
        harness.stream(), harness.output, run_config, changes_only=changes_only
    )
    try:
        for batch_id in range(batches):
            harness.deliver([("a b",)])
            await_batch(query, batch_id)
            output_sizes.append(
                sum(
                    file.stat().st_size
                    for file in Path(harness.output).rglob("*.parquet")
                )
            )
    finally:
        query.stop()
    assert max(output_sizes) <= 1.1 * most_copies * output_sizes[0]
    assert_same_rows(
        word_table(spark, harness.output).read(), [("a", batches), ("b", batches)]
    )


def test_daily_balances_recover_from_crash_and_old_versions_expire(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "op_id bigint, accno string, operation string, amount bigint, posted_on date",
    )
    for day, operation in ((1, "credit"), (2, "view"), (10, "debit")):
        harness.run(
            start_balances, [(day, "a", operation, day, date(2024, 3, day))] * 2
        )
        if day == 1:
            harness.crash_before_last_commit()
    table = VersionedTable(spark, harness.output)
    assert [table.read(version).first().balance for version in (1, 2)] == [
        1,
        -9,
    ] and table.commit().version == 2
    with pytest.raises(VersionNotFoundError, match="expired"):
        table.read(0)


def test_usage_is_reported_exactly_once_after_crash_between_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, SCHEMAS["cloud_messages"])
    first_batch, second_batch, last_batch = (
        [row for row in ROWS["cloud_messages"] if row[1] == batch_no]
        for batch_no in (1, 2, 5)
    )
    harness.run(start_service_usage, first_batch + second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "overwrite", lambda *_: 1 / 0)
        harness.run(start_service_usage, second_batch + last_batch)
    harness.run(start_service_usage)
    assert_matches_sql(
        VersionedTable(spark, f"{harness.output}/hours").read(),
        awkward_dir,
        SERVICE_USAGE_STREAM_REPORT,
    )
    assert min(
        to_tuples(VersionedTable(spark, f"{harness.output}/open").read().select("time"))
    ) == (at("12:00"),)
