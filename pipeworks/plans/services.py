"""Long-running services that connect each streaming job to its live source.

A service's keyword arguments become its command-line options. A topic is ``kafka://servers/name`` or a directory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.sets import labelled_union
from pipeworks.plans.accounts import balances, spending
from pipeworks.plans.cloud import logins as cloud
from pipeworks.plans.cloud.usage import start_service_usage
from pipeworks.plans.people import dimension as persons
from pipeworks.plans.people import messages as people
from pipeworks.plans.people.records import PERSON_AVRO_SCHEMA
from pipeworks.plans.phones import actions, health
from pipeworks.plans.sales.attribution import start_attribution
from pipeworks.plans.trades import messages as relay
from pipeworks.plans.trades import profits
from pipeworks.plans.words.counts import start_word_count
from pipeworks.sources.files import read_files
from pipeworks.sources.tables import SCHEMAS
from pipeworks.streaming.runs import RunConfig, QueryStarter
from pipeworks.streaming.sources import start_on_landing_folder, stream_files
from pipeworks.streaming.topics import as_text, resolve_topic


class Service(NamedTuple):
    """A streaming service definition. ``wire(start, spark, output, run)`` opens the source and starts the job."""

    start: Callable
    wire: Callable[..., StreamingQuery | list[StreamingQuery]]
    interval: str = "1 minute"


def _wire_topic(
    start: QueryStarter,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
):
    return start(resolve_topic(source).stream(spark), output, run)


def _wire_text_topic(
    start: QueryStarter,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
):
    return start(as_text(resolve_topic(source).stream(spark)), output, run)


def _wire_avro_topic(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    schema: str | None = None,
):
    return start(
        resolve_topic(source).stream(spark),
        output,
        run,
        schema_file=schema or PERSON_AVRO_SCHEMA,
    )


def _wire_low_latency_topic(
    start: QueryStarter,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
):
    if run.interval:
        run = relay.low_latency(run, resolve_topic(source), resolve_topic(output))
    return start(resolve_topic(source, low_latency=True).stream(spark), output, run)


def _wire_text_files(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    changes_only: bool = False,
):
    return start(
        stream_files(spark, source, "text", "text string"),
        output,
        run,
        changes_only=changes_only,
    )


def _make_file_stream_wiring(table: str) -> Callable:
    def wire(
        start: QueryStarter,
        spark: SparkSession,
        output: str,
        run: RunConfig,
        *,
        source: str,
        file_format: str = "parquet",
    ):
        return start(
            stream_files(spark, source, file_format, SCHEMAS[table]), output, run
        )

    return wire


def _wire_sql_statement(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    statement: str = actions.OPEN_ACTIONS_SQL,
):
    return start(
        stream_files(spark, source, schema=SCHEMAS["phone_events"]),
        output,
        run,
        statement=statement,
    )


def _make_backlog_wiring(table: str) -> Callable:
    def wire(
        start: Callable,
        spark: SparkSession,
        output: str,
        run: RunConfig,
        *,
        source: str,
        file_format: str = "parquet",
    ):
        backlog = read_files(spark, source, file_format, SCHEMAS[table])
        return start(
            stream_files(spark, source, file_format, SCHEMAS[table]),
            output,
            run,
            backlog=backlog,
        )

    return wire


def _wire_static_reports(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    stored: str,
    matched_only: bool = False,
):
    events = stream_files(spark, source, schema=SCHEMAS["phone_events"])
    return start(
        events, output, run, stored=read_files(spark, stored), matched_only=matched_only
    )


def _wire_dimension_changes(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    dimension: str,
):
    changes = stream_files(spark, source, schema=SCHEMAS["person_changes"])
    return start(changes, output, run, dimension=read_files(spark, dimension))


def _wire_staff_logins(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    logins: str,
    staff: str,
):
    messages = labelled_union(
        "topic", {cloud.LOGINS: as_text(resolve_topic(logins).stream(spark))}
    )
    return start(messages, output, run, staff=read_files(spark, staff))


def _wire_cloud_topics_with_backlog(
    start: Callable,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    hosts: str,
    logins: str,
):
    topics = resolve_topic(hosts), resolve_topic(logins)
    backlog = _union_cloud_messages(*(topic.read(spark) for topic in topics))
    return start(
        _union_cloud_messages(*(topic.stream(spark) for topic in topics)),
        output,
        run,
        backlog=backlog,
    )


def _wire_cloud_topics(
    start: QueryStarter,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    hosts: str,
    logins: str,
):
    return start(
        _union_cloud_messages(
            resolve_topic(hosts).stream(spark), resolve_topic(logins).stream(spark)
        ),
        output,
        run,
    )


def _union_cloud_messages(hosts: DataFrame, logins: DataFrame) -> DataFrame:
    return labelled_union(
        "topic", {cloud.HOSTS: as_text(hosts), cloud.LOGINS: as_text(logins)}
    )


SERVICES = {
    "account-balances": Service(
        balances.start_balances, _make_file_stream_wiring("account_ops")
    ),
    "click-attribution": Service(start_attribution, _make_backlog_wiring("events")),
    "host-first-logins": Service(
        cloud.start_first_logins, _wire_cloud_topics_with_backlog
    ),
    "host-logins": Service(cloud.start_host_logins, _wire_cloud_topics_with_backlog),
    "host-usage": Service(start_service_usage, _wire_cloud_topics),
    "last-logins": Service(cloud.start_last_logins, _wire_staff_logins),
    "message-relay": Service(
        relay.start_relay, _wire_low_latency_topic, relay.PROGRESS_INTERVAL
    ),
    "people-avro-consume": Service(people.start_avro_consumer, _wire_avro_topic),
    "people-avro-publish": Service(people.start_avro_publisher, _wire_avro_topic),
    "people-csv-relay": Service(people.start_csv_relay, _wire_topic),
    "people-fan-out": Service(people.start_fan_out, _wire_topic),
    "people-ingest": Service(
        people.start_file_ingest, start_on_landing_folder, "50 seconds"
    ),
    "people-json-relay": Service(people.start_json_relay, _wire_topic),
    "person-upsert": Service(persons.start_change_upsert, _wire_dimension_changes),
    "phone-action-counts": Service(
        actions.start_action_counts, _make_file_stream_wiring("phone_events")
    ),
    "phone-action-dedup": Service(
        actions.start_deduplication, _make_file_stream_wiring("phone_events")
    ),
    "phone-action-query": Service(actions.start_action_query, _wire_sql_statement),
    "phone-health-enrich": Service(health.start_enrichment, _wire_static_reports),
    "phone-health-pairs": Service(
        health.start_pairing, _make_backlog_wiring("phone_events")
    ),
    "phone-sessions": Service(
        actions.start_sessions, _make_file_stream_wiring("phone_events")
    ),
    "spending-totals": Service(
        spending.start_running_totals, _make_file_stream_wiring("account_ops")
    ),
    "spending-trailing-week": Service(
        spending.start_trailing_week, _make_file_stream_wiring("account_ops")
    ),
    "trade-closed-windows": Service(profits.start_closed_windows, _wire_text_topic),
    "trade-largest": Service(profits.start_largest_trades, _wire_text_topic),
    "trade-profits": Service(profits.start_all_profits, _wire_text_topic),
    "trade-profits-by-symbol": Service(
        profits.start_profits_by_symbol, _wire_text_topic
    ),
    "trade-window-updates": Service(profits.start_window_updates, _wire_text_topic),
    "word-count": Service(start_word_count, _wire_text_files),
}
