"""Skew-aware joins that spread hot keys across tasks and return exactly the same rows as a regular join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.functions.numbers import floor_quotient
from pipeworks.operators.skew import (
    LEFT_SALTS,
    RIGHT_SALTS,
    HotKeys,
    join_key_metadata,
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
    row_hash,
)
from pipeworks.session import MAX_SHUFFLE_PARTITIONS, get_shuffle_partitions

OUTER_JOINS = ("left", "right", "full")
FILTERING_JOINS = ("semi", "anti")

# Longer time slots replicate fewer rows into a second slot; shorter ones compare fewer non-matching rows.
BANDS_PER_SLOT = 4
# Hash tables cannot spill to disk, so cap the stored size of each task's build side.
HASH_BUILD_BYTES = 32 << 20

_SALT, _SLOT = "_salt", "_slot"
_LEFT_COPIES = "_left_copies"
_RIGHT_COPIES = "_right_copies"
_RIGHT_SLOTS = "_right_slots"
# Columns for the ``row_hash`` that determines a row's salts and is shared by its replicas. Inputs may supply their own.
LEFT_TAG, RIGHT_TAG = "_left_tag", "_right_tag"
_HELPERS = (
    _SALT,
    _SLOT,
    _LEFT_COPIES,
    _RIGHT_COPIES,
    _RIGHT_SLOTS,
    LEFT_TAG,
    RIGHT_TAG,
)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, using a broadcast join if it fits and a salted join otherwise.

    ``measure`` is an optional, cheaper DataFrame to scan for hot keys. It should have about the same keys as ``rows``.
    """
    _check_join_type(how, ("inner", "left", *FILTERING_JOINS))
    if how in FILTERING_JOINS:
        lookup = lookup.select(*on).distinct()
    if fits_broadcast(lookup):
        return _equi_join(rows, F.broadcast(lookup), on, how, null_safe)
    hot = find_hot_keys(on, rows if measure is None else measure)
    return salted_join(rows, lookup, on, how, null_safe=null_safe, hot=hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join two large tables, salting each hot key across a number of tasks that depends on its size.

    A key with ``a`` left salts and ``b`` right salts gets an ``a * b`` salt grid. A left row is replicated across one
    grid row and a right row across one grid column, so each pair is joined exactly once. Other keys are not replicated.

    Pass ``hot`` to skip hot key detection. For outer joins, a key marked as hot on one side must exist on that side.
    ``strategy`` is a join hint for the right side. ``shuffle_hash`` avoids sorting either side and uses enough
    partitions for the hash tables to fit in memory. The hint is dropped if that would take too many partitions.
    """
    _check_join_type(how, ("inner", *OUTER_JOINS, *FILTERING_JOINS))
    if how in FILTERING_JOINS:
        right = right.select(*on).distinct()
    if hot is None:
        hot = find_hot_keys(on, left, None if how in FILTERING_JOINS else right)
    num_partitions = (
        estimated_bytes(right) // HASH_BUILD_BYTES + 1
        if strategy == "shuffle_hash"
        else 0
    )
    if hot:
        left, right = _salt(
            *_with_row_hashes(left, right),
            hot,
            null_safe,
            copy_left=how not in FILTERING_JOINS,
        )
        on = [*on, _SALT]
    if num_partitions > MAX_SHUFFLE_PARTITIONS:
        strategy = None
    elif num_partitions > get_shuffle_partitions(left.sparkSession):
        left = left.repartition(num_partitions, *on)
        right = right.repartition(num_partitions, *on)
    joined = _equi_join(
        left, right.hint(strategy) if strategy else right, on, how, null_safe
    )
    if hot and how in OUTER_JOINS:
        # A row is replicated only if its key exists on the other side, so at least one of its replicas has a match.
        joined = joined.filter(~_is_unmatched_replica())
    return joined.drop(*_HELPERS)


@dataclass(frozen=True)
class TimeBand:
    """Join condition requiring ``right_time - left_time`` to be between ``earliest`` and ``latest``, inclusive."""

    left_time: str
    right_time: str
    latest: timedelta
    earliest: timedelta = timedelta(0)

    def __post_init__(self):
        if self.latest < self.earliest:
            raise ValueError("The band ends before it starts")

    def condition(self) -> Column:
        left = F.col(self.left_time)
        right = F.col(self.right_time)
        return (right >= left + F.lit(self.earliest)) & (
            right <= left + F.lit(self.latest)
        )

    def slots(self) -> tuple[Column, Column]:
        """Return a left row's time slot and the one or two slots in which a right row can have matches."""
        earliest, latest = (
            offset // timedelta(microseconds=1)
            for offset in (self.earliest, self.latest)
        )
        slot_micros = max(BANDS_PER_SLOT * (latest - earliest), 1)

        def get_slot(time_col: str, offset: int = 0) -> Column:
            return floor_quotient(F.unix_micros(time_col) - offset, slot_micros)

        candidate_slots = F.array(
            get_slot(self.right_time, latest), get_slot(self.right_time, earliest)
        )
        return get_slot(self.left_time), F.array_distinct(candidate_slots)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    band: TimeBand,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on equal keys and a time range, comparing only rows with the same key and time slot."""
    return resolve_unmatched(
        partial_interval_join(left, right, on, band, how, hot), how
    )


def partial_interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    band: TimeBand,
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run the first phase of ``interval_join``. Outer joins emit a separate row for each unmatched replica."""
    _check_join_type(how, ("inner", *OUTER_JOINS))
    left_slot, right_slots = band.slots()
    join_keys = [*on, _SLOT]

    def assign_slots(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            left.withColumns({_SLOT: left_slot, _LEFT_COPIES: F.lit(1)}),
            right.withColumn(_SLOT, F.explode(right_slots)).withColumn(
                _RIGHT_COPIES, F.lit(1)
            ),
        )

    if hot is None:
        hot = find_hot_keys(join_keys, *assign_slots(left, right))
    if hot:
        left, right = _salt(*assign_slots(*_with_row_hashes(left, right)), hot)
        join_keys.append(_SALT)
    else:
        left, right = assign_slots(left, right)
    num_slots = F.size(right_slots)
    right = right.withColumns(
        {_RIGHT_COPIES: F.col(_RIGHT_COPIES) * num_slots, _RIGHT_SLOTS: num_slots}
    )
    return _equi_join(left, right, join_keys, how, condition=band.condition())


def resolve_unmatched(
    joined: DataFrame, how: str, *, read_once: bool = False
) -> DataFrame:
    """Run the second phase of ``interval_join``: keep one unmatched copy of a row only if none of its replicas matched.

    ``joined`` is read twice so that only unmatched replicas are shuffled. With ``read_once``, all rows are shuffled.
    """
    columns = joined.drop(*_HELPERS).columns
    is_salted = _SALT in joined.columns
    if how == "inner" or (how == "left" and not is_salted):
        return joined.select(*columns)
    # Duplicate rows with different tags get different salts, so count replicas separately for each tag.
    row_key = (
        [LEFT_TAG, RIGHT_TAG, *columns]
        if is_salted
        else [*columns, F.isnull(_LEFT_COPIES)]
    )

    def deduplicate_unmatched(
        rows: DataFrame, replica_col: str, expected_count: Column, *extra_keys: str
    ) -> DataFrame:
        window = Window.partitionBy(*row_key, *extra_keys)
        ranked = rows.withColumn(
            "_place_no", F.dense_rank().over(window.orderBy(replica_col))
        )
        counted = ranked.withColumn("_places", F.max("_place_no").over(window))
        return counted.filter(
            ~_is_unmatched_replica()
            | ((F.col("_place_no") == 1) & (F.col("_places") == expected_count))
        )

    resolved = joined if read_once else joined.filter(_is_unmatched_replica())
    num_slots = F.coalesce(_RIGHT_SLOTS, F.lit(1))
    if is_salted:
        resolved = deduplicate_unmatched(
            resolved, _SALT, F.coalesce(_LEFT_COPIES, _RIGHT_COPIES) / num_slots, _SLOT
        )
    if how != "left":
        resolved = deduplicate_unmatched(resolved, _SLOT, num_slots)
    resolved = resolved.select(*columns)
    return (
        resolved
        if read_once
        else joined.filter(~_is_unmatched_replica())
        .select(*columns)
        .unionByName(resolved)
    )


def get_right_key_aliases(on: Sequence[str]) -> dict[str, str]:
    """Return the aliases of the right-side join keys, which also appear in stream-stream join state."""
    return {key: f"_right_key_{index}" for index, key in enumerate(on)}


def _is_unmatched_replica() -> Column:
    return (F.isnull(_LEFT_COPIES) | F.isnull(_RIGHT_COPIES)) & (
        F.coalesce(_LEFT_COPIES, _RIGHT_COPIES) > 1
    )


def _with_row_hashes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    sides = ((left, LEFT_TAG), (right, RIGHT_TAG))
    return [
        df if tag_col in df.columns else df.withColumn(tag_col, row_hash(df))
        for df, tag_col in sides
    ]


def _salt(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    null_safe: bool = False,
    copy_left: bool = True,
) -> tuple[DataFrame, DataFrame]:
    salt_counts = hot.frame(left.sparkSession)
    join_keys = salt_counts.drop(LEFT_SALTS, RIGHT_SALTS).columns
    left_salts = F.coalesce(LEFT_SALTS, F.lit(1))
    right_salts = F.coalesce(RIGHT_SALTS, F.lit(1)) if copy_left else F.lit(1)
    can_match = F.lit(True) if null_safe else reduce(and_, map(F.isnotnull, join_keys))

    def add_salt(
        rows: DataFrame,
        salts: Column,
        other_salts: Column,
        stride: Column,
        other_stride: Column,
        tag_col: str,
        copies_col: str,
    ):
        return (
            join_key_metadata(rows, salt_counts, join_keys)
            .withColumn(copies_col, F.when(can_match, other_salts).otherwise(1))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1)))
            .withColumn(
                _SALT, F.pmod(tag_col, salts) * stride + F.col("_copy") * other_stride
            )
            .drop("_copy", LEFT_SALTS, RIGHT_SALTS)
        )

    return (
        add_salt(
            left, left_salts, right_salts, right_salts, F.lit(1), LEFT_TAG, _LEFT_COPIES
        ),
        add_salt(
            right,
            right_salts,
            left_salts,
            F.lit(1),
            right_salts,
            RIGHT_TAG,
            _RIGHT_COPIES,
        ),
    )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named columns, keeping one copy of each join key."""
    aliases = get_right_key_aliases(on)
    predicates = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases),
        predicates if condition is None else [*predicates, condition],
        how,
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _check_join_type(how: str, allowed: Sequence[str]) -> None:
    if how not in allowed:
        raise ValueError(f"Join type {how!r} is not one of {', '.join(allowed)}")
