"""Maintain the person dimension from change data capture (CDC) records and landing files."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.operators.aggregates import last_per_key
from pipeworks.operators.dimensions import (
    classify_changes,
    get_current_versions,
    scd1_merge,
    scd2_is_merged,
    scd2_merge,
    scd2_replay,
    get_latest_changes,
)
from pipeworks.plans import job
from pipeworks.plans.people.files import people_json_quarantine
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import CommitMetadata, VersionedTable
from pipeworks.storage import new_work_path
from pipeworks.streaming.replay import drain
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import commit_batches
from pipeworks.streaming.sources import stream_table

KEY = ("id",)
RUN_DATE = date(2024, 3, 2)
DAYS_PER_COMMIT = 31

_APPLIED_THROUGH = "applied_through"


def merge_history(
    target: VersionedTable, initial_df: DataFrame, delta_df: DataFrame, run_date: date
) -> DataFrame:
    """Apply an SCD Type 2 merge to ``target``, starting from ``initial_df`` on the first run, and return the table.

    The write is skipped if ``delta_df`` has already been merged, so reruns are idempotent.
    """
    if not (target.newest() and scd2_is_merged(target.read(), delta_df, KEY)):
        target.overwrite(
            scd2_merge(_read_or_default(target, initial_df), delta_df, KEY, run_date)
        )
    return target.read()


def apply_pending_changes(
    target: VersionedTable,
    initial_df: DataFrame,
    changes: DataFrame,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Apply unprocessed ``changes`` in date order and return the updated dimension.

    Each commit records its last change date as a high-water mark, so an interrupted run resumes without applying a
    day twice.
    """
    high_water_mark = target.mark(_APPLIED_THROUGH)
    if high_water_mark:
        changes = changes.filter(
            F.col("change_date") > date.fromisoformat(high_water_mark)
        )
    pending_dates = changes.agg(F.sort_array(F.collect_set("change_date"))).first()[0]
    for batch_dates in batched(pending_dates, days_per_commit):
        batch_df = changes.filter(
            F.col("change_date").between(batch_dates[0], batch_dates[-1])
        )
        daily_changes = get_latest_changes(
            batch_df, [*KEY, "change_date"], "change_seq"
        )
        merged_df = scd2_replay(
            _read_or_default(target, initial_df), daily_changes, KEY, "change_date"
        )
        target.overwrite(merged_df, {_APPLIED_THROUGH: batch_dates[-1].isoformat()})
    return _read_or_default(target, initial_df)


def person_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, KEY, sequence="last_change_seq")


def start_change_upsert(
    changes: DataFrame, output: str, run: RunConfig, *, dimension: DataFrame
) -> StreamingQuery:
    """Upsert a CDC stream into a table initialized with the current records of ``dimension``.

    Each micro-batch commits a new version without reading the table. The highest sequence number per key is selected
    at read time (merge-on-read), so changes can arrive out of order.
    """
    target = person_table(changes.sparkSession, output)
    target.start_with(
        get_current_versions(dimension, KEY).withColumn(
            "last_change_seq", F.lit(None).cast("bigint")
        )
    )

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        target.upsert(last_per_key(batch_df, KEY, ["last_change_seq"]), metadata)

    updates_df = changes.dropna(subset=KEY).select(
        "id", "name", "city", F.col("change_seq").alias("last_change_seq")
    )
    return commit_batches(updates_df, target.versions, upsert_batch, run)


@job
def person_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a CDC merge by classifying each person as new, changed or unchanged."""
    current_df = get_current_versions(read_table(spark, data_dir, "person_dim"), KEY)
    return classify_changes(current_df, _read_latest_changes(spark, data_dir), KEY)


@job
def person_scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current person records, merge their latest changes as SCD Type 1, and return the table."""
    target = VersionedTable(spark, new_work_path(spark, "persons"))
    target.create(get_current_versions(read_table(spark, data_dir, "person_dim"), KEY))
    target.overwrite(
        scd1_merge(target.read(), _read_latest_changes(spark, data_dir), KEY)
    )
    return target.read()


@job
def person_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's latest change as SCD Type 2, effective on the run date, and return the full dimension."""
    dimension = read_table(spark, data_dir, "person_dim")
    return merge_history(
        _create_target_table(spark),
        dimension,
        _read_latest_changes(spark, data_dir),
        RUN_DATE,
    )


@job
def person_scd2_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay CDC records day by day, each effective on its change date, and return the full dimension."""
    dimension = read_table(spark, data_dir, "person_dim")
    changes = read_table(spark, data_dir, "person_changes")
    return apply_pending_changes(_create_target_table(spark), dimension, changes)


@job
def people_drop_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid JSON landing records and merge each person's latest valid record into the dimension."""
    valid_df = people_json_quarantine(spark, data_dir).filter(F.col("status") == "good")
    delta_df = get_latest_changes(
        valid_df.select("record_id", "id", "name", "city"), KEY, "record_id"
    )
    return merge_history(
        _create_target_table(spark),
        read_table(spark, data_dir, "person_dim"),
        delta_df,
        RUN_DATE,
    )


@job
def person_changes_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC stream into a versioned table of current person records and return its latest version."""
    start_query = partial(
        start_change_upsert, dimension=read_table(spark, data_dir, "person_dim")
    )
    return person_table(
        spark, drain(start_query, stream_table(spark, data_dir, "person_changes"))
    ).read()


def _read_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_changes(
        read_table(spark, data_dir, "person_changes").drop("change_date"),
        KEY,
        "change_seq",
    )


def _create_target_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, new_work_path(spark, "person_history"))


def _read_or_default(target: VersionedTable, default_df: DataFrame) -> DataFrame:
    return target.read() if target.newest() else default_df
