from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pipeworks.llm.sharding import assign_shards, build_hash_ring
from tests.inspecting import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def reference_shard_assignments(
    key_hashes: dict[int, int], n_shards: int, virtual_nodes: int
) -> dict[int, int]:
    ring_positions, ring_shards = zip(*build_hash_ring(n_shards, virtual_nodes))
    remaining_capacity = [
        len(key_hashes) // n_shards + (shard < len(key_hashes) % n_shards)
        for shard in range(n_shards)
    ]
    assignments, probe_offset = {}, 0
    while len(assignments) < len(key_hashes):
        for key in sorted(set(key_hashes) - set(assignments), key=key_hashes.get):
            shard = ring_shards[
                (bisect_left(ring_positions, key_hashes[key]) + probe_offset)
                % len(ring_positions)
            ]
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                assignments[key] = shard
        probe_offset += 1
    return assignments


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_assignments_match_hash_ring_reference(spark):
    keys_df = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("position")
    )
    result_df = assign_shards(keys_df, 5, virtual_nodes=3)
    sharded_rows = result_df.collect()
    assert {
        row.doc_id: row.shard for row in sharded_rows
    } == reference_shard_assignments(dict(keys_df.collect()), 5, 3)
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert "Python" not in get_physical_plan(result_df)


def test_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(9000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, n, slack=0.05).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 1.3 * 9000 / 9
    assert max(Counter(after.values()).values()) <= 1050


def test_edge_case_rows_are_sharded_evenly(table):
    rows = (
        [(7, "same", "a")] * 40
        + [(None, None, None)] * 9
        + [(1, "", "a"), (2, generate_text(50_000, 1), None)]
    )
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).selectExpr(
        "*", "'old' AS shard", "map(1, 2) AS unhashable"
    )
    sharded_rows = assign_shards(docs_df.repartition(4), 8, virtual_nodes=4).collect()
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert preserves_conflicting_columns(sharded_rows)
    assert_balanced_and_contiguous(sharded_rows, 8)


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table(DOCUMENT_SCHEMA), 8).collect() == []


def test_rejects_zero_shards(table):
    with pytest.raises(ValueError):
        assign_shards(table(DOCUMENT_SCHEMA), 0)
