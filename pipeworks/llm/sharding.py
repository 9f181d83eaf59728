"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key maps to the next node clockwise; if that node's shard is full,
it overflows to the following node, and so on. All keys on the arc between two nodes share a probe sequence, so
assignments are planned from one count per arc, and each row's shard and slot are derived from its rank on the ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from pipeworks.functions.numbers import count_below
from pipeworks.llm.frames import (
    ROW,
    literal_table,
    with_row_index,
    pack_columns,
    unpack_columns,
)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, a zero-based shard ID, and ``slot``, the row's consecutive index within its shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes differ by at
    most one; with more, fewer rows move when shards or rows are added. Rows are processed with built-in functions only,
    and at most ``num_shards * (virtual_nodes + 1) + 1`` rows are collected and broadcast.

    Every row is assigned exactly once, and null is treated as a regular key. Rows with the same key share a ring
    position, are ordered by a hash of their other values, and overflow like any other rows. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input returns an empty DataFrame.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and slack cannot be negative"
        )
    node_positions, node_shards = zip(
        *build_hash_ring(num_shards, virtual_nodes), strict=True
    )
    keyed_df = pack_columns(df, position=F.xxhash64(key))
    keyed_df = keyed_df.withColumns(
        {
            "arc": count_below(node_positions, F.col("position")),
            "tie": _content_hash(df),
        }
    )
    ranked_df = with_row_index(keyed_df, ["position", "tie"], "rank")

    arc_counts = dict(ranked_df.groupBy("arc").count().collect())
    rank_ranges = list(
        _assign_rank_ranges(
            arc_counts,
            node_shards,
            _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
        )
    )
    ranges_df = literal_table(
        df.sparkSession,
        rank_ranges,
        "arc int, first bigint, last bigint, shard int, first_slot bigint",
    )
    assigned_df = ranked_df.join(F.broadcast(ranges_df), "arc").filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
    return unpack_columns(
        assigned_df.withColumn(
            "slot", F.col("first_slot") + F.col("rank") - F.col("first")
        ),
        "shard",
        "slot",
    )


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's (position, shard) in clockwise order. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_rank_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict]:
    """Assign rank ranges to shards. Arcs advance in lockstep, so overflow never displaces a key from its home node."""
    pending = dict(sorted(arc_counts.items()))
    end_ranks = dict(zip(pending, accumulate(pending.values()), strict=True))
    shard_sizes = [0] * len(capacities)
    for step in count():
        for arc, remaining in pending.items():
            shard = node_shards[(arc + step) % len(node_shards)]
            if num_assigned := min(remaining, capacities[shard] - shard_sizes[shard]):
                first = end_ranks[arc] - remaining
                yield dict(
                    arc=arc,
                    first=first,
                    last=first + num_assigned - 1,
                    shard=shard,
                    first_slot=shard_sizes[shard],
                )
                shard_sizes[shard] += num_assigned
                pending[arc] -= num_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
        if not pending:
            return


def _content_hash(df: DataFrame) -> Column:
    atomic_cols = [
        F.col(ROW)[field.name]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.lit(0), *atomic_cols)
