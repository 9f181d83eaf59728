from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from pipeworks.llm import vector_search
from pipeworks.llm.vector_search import (
    LARGEST,
    find_top_k_by_bounds,
    build_approximation_file,
    compute_score_bounds,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def test_search_is_exact_with_multiple_blocks_and_ties(table, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 8 * 20)
    vectors = np.random.default_rng(1).integers(-900, 900, (300, 8))
    vectors[100:200] = vectors[0]
    index = build_approximation_file(
        table(VECTOR_SCHEMA, *enumerate((vectors / 1024).tolist())), bits=3
    )
    expected = []
    for query_id in range(0, 300, 7):
        ranked = sorted(
            (-int(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], start=1)
        ]
    assert_same_rows(index.neighbours(F.col("id") % 7 == 0, 10), expected)


def test_score_bounds_are_valid_and_prune_most_reads(table):
    rows = enumerate(np.random.default_rng(2).normal(size=(2000, 16)).tolist())
    index = build_approximation_file(table(VECTOR_SCHEMA, *rows))
    index_rows = index.rows.collect()
    vectors = np.array([row.vector for row in index_rows])
    cells = np.array([list(row.cells) for row in index_rows])
    for query, (lower, upper) in zip(
        vectors, compute_score_bounds(vectors[:20], cells, index.marks)
    ):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()
        _, scores, read_count = find_top_k_by_bounds(
            query, vectors, np.arange(2000), lower, upper, 10
        )
        assert (
            list(scores) == sorted(vectors @ query, reverse=True)[:10]
            and read_count < 200
        )


def test_search_handles_invalid_duplicate_and_variable_length_vectors(table):
    invalid_rows = [
        (None, [9, 9]),
        (20, None),
        (21, [None, 1]),
        (22, [nan, 1]),
        (23, [-inf, 1]),
    ]
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [2]),
        (3, []),
        (4, [-0.0001, 0]),
        *invalid_rows,
    ]
    index = build_approximation_file(
        with_conflicting_columns(table(VECTOR_SCHEMA, *rows)).selectExpr("*", "0 AS id")
    )
    top_score = 2 * 1024**2
    expected_neighbours = [
        (1, 1, 1, top_score),
        (1, 2, 2, top_score),
        (1, 3, 3, 0),
        (1, 4, 4, -1024),
    ]
    assert_same_rows(index.neighbours(F.col("id") == 1, 10), expected_neighbours * 2)
    queries_df = table(VECTOR_SCHEMA, (1, [0, 1, 5]), (9, None))
    assert_same_rows(
        index.search(queries_df, 2), [(1, 1, 1, 1024**2), (1, 2, 1, 1024**2)]
    )


def test_large_components_are_scored_exactly_until_saturation(table):
    index = build_approximation_file(
        table(
            VECTOR_SCHEMA,
            (1, [2.0**40, 1]),
            (2, [1, 3]),
            (3, [1e30, 0]),
            (4, [-1e30, 0]),
        )
    )
    expected = [(1, 1, 3, LARGEST), (1, 2, 2, 2**60 + 3 * 1024**2), (1, 3, 4, -LARGEST)]
    assert_same_rows(index.neighbours(F.col("id") == 1, 5), expected)


def test_empty_index_returns_no_results(table):
    index = build_approximation_file(table(VECTOR_SCHEMA))
    assert (
        index.search(table(VECTOR_SCHEMA, (1, [1.0])), 3).collect()
        == index.neighbours(F.lit(True), 3).collect()
        == []
    )
