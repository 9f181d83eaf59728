"""Slowly changing dimensions (SCD).

A *delta* has one row per key, containing the key and all tracked attributes. A Type 2 dimension also has ``s_dt``
(a version's inclusive start date), ``e_dt`` (its exclusive end date) and ``is_active`` (``Y`` or ``N``).
Values are compared using exact, null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.operators.aggregates import last_per_key
from pipeworks.operators.skew import fits_broadcast

START, END, ACTIVE = VALIDITY = ("s_dt", "e_dt", "is_active")
OPEN_END_DATE = date(9999, 12, 31)


def is_active() -> Column:
    return F.col(ACTIVE) == "Y"


def get_current_versions(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the attributes of each key's active version. If several are active, use the latest by start date."""
    return last_per_key(
        dimension.filter(is_active()).drop(END, ACTIVE), keys, [START]
    ).drop(START)


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate a change log to the latest change per key, dropping changes with a null key."""
    return last_per_key(changes.dropna(subset=list(keys)), keys, [sequence_col]).drop(
        sequence_col
    )


def classify_changes(
    current: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify keys from both inputs as ``new``, ``changed`` or ``unchanged``, with ``old_`` and ``new_`` values."""
    tracked_cols = _get_attribute_columns(delta, keys)
    old, new = F.col("old"), F.col("new")
    joined = current.select(*keys, F.struct(*tracked_cols).alias("old")).join(
        delta.select(*keys, F.struct(*tracked_cols).alias("new")), list(keys), "full"
    )
    return joined.select(
        *keys,
        F.when(old.isNull(), "new")
        .when(old != new, "changed")
        .otherwise("unchanged")
        .alias("change_type"),
        new.isNotNull().alias("in_delta"),
        *(
            F.col(side)[column].alias(f"{side}_{column}")
            for side in ("old", "new")
            for column in tracked_cols
        ),
    )


def scd1_merge(current: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the delta by key without keeping history (SCD Type 1). Other rows are unchanged."""
    return current.join(delta, list(keys), "anti").unionByName(delta)


def scd2_initial(df: DataFrame, start_date: date) -> DataFrame:
    """Initialize a Type 2 dimension with one active version per row."""
    return df.withColumns(
        {START: F.lit(start_date), END: F.lit(OPEN_END_DATE), ACTIVE: F.lit("Y")}
    )


def scd2_merge(
    dimension: DataFrame, delta: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Expire changed active versions on ``as_of`` and insert a version for each new or changed key in the delta."""
    return scd2_replay(
        dimension, delta.withColumn("_as_of", F.lit(as_of)), keys, "_as_of"
    )


def scd2_is_merged(dimension: DataFrame, delta: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether merging the delta would be a no-op."""
    return (
        classify_changes(dimension.filter(is_active()), delta, keys)
        .filter("change_type != 'unchanged'")
        .isEmpty()
    )


def scd2_replay(
    dimension: DataFrame, deltas: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Merge daily deltas in ascending ``date_col`` order. ``deltas`` must have one row per key and date.

    All dates are applied in one pass. Each change is valid until the key's next change, so only the first needs to be
    compared with the dimension. Even a hot key has at most one change and one version per day. Expired versions are
    not shuffled, and neither are versions of unaffected keys when the delta keys are small enough to broadcast.
    """
    keys, tracked_cols = list(keys), _get_attribute_columns(deltas, [*keys, date_col])
    unaffected = dimension.filter(~is_active())
    active = dimension.filter(is_active())
    if fits_broadcast(changed_keys := deltas.select(*keys)):
        unaffected = unaffected.unionByName(
            active.join(F.broadcast(changed_keys), keys, "anti")
        )
        active = active.join(F.broadcast(changed_keys), keys, "semi")

    values = F.struct(*tracked_cols)
    window = Window.partitionBy(*keys)
    changes = (
        deltas.withColumnRenamed(date_col, START)
        .withColumn("_before", F.lag(values).over(window.orderBy(START)))
        .filter(~values.eqNullSafe(F.col("_before")))
        .withColumns(
            {
                "_until": F.lead(START).over(window.orderBy(START)),
                "_is_first": F.isnull("_before"),
            }
        )
    )
    is_first = F.col("_is_first")
    is_existing = F.isnull("_is_first")
    first_change = F.col("_first")
    # If the first change has the same values as an existing version, keep that version in place of the change.
    is_unchanged = is_existing & (values == first_change["values"])
    versions = (
        active.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "_first",
            F.max(
                F.when(is_first, F.struct(values.alias("values"), START, "_until"))
            ).over(window),
        )
        .withColumn("_has_confirmed", F.bool_or(is_unchanged).over(window))
        .filter(is_existing | ~(is_first & F.col("_has_confirmed")))
    )
    end_date = (
        F.when(is_unchanged, first_change["_until"])
        .when(is_existing, first_change[START])
        .otherwise(F.col("_until"))
    )
    validity = {
        END: F.coalesce(end_date, END, F.lit(OPEN_END_DATE)),
        ACTIVE: F.nvl2(end_date, F.lit("N"), F.lit("Y")),
    }
    return unaffected.unionByName(
        versions.withColumns(validity).select(*dimension.columns)
    )


def _get_attribute_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in keys]
