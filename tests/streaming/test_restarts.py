"""Tests that job results are independent of input order, batch boundaries and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pipeworks.plans.accounts import spending
from pipeworks.plans.cloud import logins
from pipeworks.plans.people import dimension, messages
from pipeworks.plans.phones import actions, health
from pipeworks.plans.trades import profits
from pipeworks.plans.words import counts
from pipeworks.sources.tables import SCHEMAS, read_table, table_path
from pipeworks.sources.versioned import VersionedTable
from pipeworks.streaming.replay import drain
from pipeworks.streaming.sources import stream_table
from pipeworks.streaming.topics import as_messages
from tests.comparing import assert_same_rows, to_tuples
from tests.streaming.feeding import StreamHarness


def adapt_to_line_input(start):
    return lambda lines_df, output, run_config: start(
        as_messages(lines_df, "record_id", None, F.col("raw_text")), output, run_config
    )


# Job name -> (source table, start function, static tables by argument name, output table factory or None).
JOBS = {
    "running totals": (
        "account_ops",
        spending.start_running_totals,
        {},
        spending.spending_table,
    ),
    "trailing week": (
        "account_ops",
        spending.start_trailing_week,
        {},
        spending.spending_table,
    ),
    "last logins": (
        "cloud_messages",
        logins.start_last_logins,
        {"staff": "staff"},
        logins.employee_table,
    ),
    "upsert": (
        "person_changes",
        dimension.start_change_upsert,
        {"dimension": "person_dim"},
        dimension.person_table,
    ),
    "relay": (
        "person_records",
        adapt_to_line_input(messages.start_json_relay),
        {},
        None,
    ),
    "csv relay": (
        "person_records",
        adapt_to_line_input(messages.start_csv_relay),
        {},
        None,
    ),
    "avro": (
        "person_records",
        adapt_to_line_input(messages.start_avro_publisher),
        {},
        None,
    ),
    "window counts": (
        "phone_events",
        actions.start_action_counts,
        {},
        actions.count_table,
    ),
    "sessions": ("phone_events", actions.start_sessions, {}, VersionedTable),
    "sql": ("phone_events", actions.start_action_query, {}, None),
    "enrichment": (
        "phone_events",
        health.start_enrichment,
        {"stored": "phone_events"},
        None,
    ),
    "profits": ("trade_messages", profits.start_all_profits, {}, profits.window_table),
    "all words": ("documents", counts.start_word_count, {}, counts.word_table),
    "changed words": (
        "documents",
        partial(counts.start_word_count, changes_only=True),
        {},
        counts.word_table,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_crash_match_single_run(
    spark, generated_dir, tmp_path, name
):
    source, start, static_inputs, table_factory = JOBS[name]
    start = partial(
        start,
        **{
            arg_name: read_table(spark, generated_dir, table_name)
            for arg_name, table_name in static_inputs.items()
        }
    )

    def read_output(output: str) -> list[tuple]:
        return to_tuples(
            table_factory(spark, output).read().drop("days")
            if table_factory
            else spark.read.parquet(output)
        )

    arrow_table = pq.read_table(table_path(generated_dir, source))
    harness = StreamHarness(spark, tmp_path, SCHEMAS[source])
    harness.run(start, arrow_table.take(list(range(1, arrow_table.num_rows, 2))))
    harness.crash_before_last_commit()
    harness.run(start, arrow_table.take(list(range(0, arrow_table.num_rows, 2))))

    expected_rows = read_output(
        drain(start, stream_table(spark, generated_dir, source))
    )
    assert expected_rows
    assert_same_rows(read_output(harness.output), expected_rows)
