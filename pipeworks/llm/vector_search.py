"""Exact top-k inner product search using a vector approximation file, or VA-file (Weber, Schek and Blott, 1998).

Each dimension is split into equal-frequency cells, and each vector is approximated by its cell indices. These indices
alone give lower and upper bounds on a query's score. Candidates are then scored exactly in descending order of upper
bound, stopping once no remaining vector can enter the top k. This is equivalent to scanning in ascending order of the
distance's lower bound, where distance is the negated score.

Spark distributes the search across tiles, each pairing an index block with a query block, and merges their results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pipeworks.llm.batches import to_binary_array, get_bytes_and_offsets, concat_ranges
from pipeworks.llm.frames import literal_array, stored
from pipeworks.session import core_count

# Components per vector or query block, and score bounds computed per batch. These limit memory usage per task.
BLOCK_COMPONENTS = 1 << 21
BOUNDS_AT_ONCE = 1 << 20

# Components and scores are clamped to this magnitude so that both fit in 64 bits.
LARGEST = 1 << 62
# Bounds are computed in doubles, so each term is widened by this relative tolerance to absorb rounding error.
_ROUNDING = 1e-10


@dataclass(frozen=True)
class ApproximationFile:
    """A materialised table of ``row`` (unique), ``id``, ``vector`` and ``cells``, with per-dimension cell boundaries."""

    rows: DataFrame
    marks: np.ndarray
    scale: int

    def neighbours(self, query_filter: Column, k: int) -> DataFrame:
        """Like ``search``, but query with indexed rows whose ``id`` matches ``query_filter``. Excludes self-matches."""
        return self._top_k(self.rows.filter(query_filter).drop("cells"), k)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        *,
        query_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as query_id, rank (1-based), vec_id and score.

        Ties are broken by ascending id. Queries are quantised and filtered like the indexed vectors. Duplicate queries
        each get their own results.
        """
        query_row_id = -1 - F.monotonically_increasing_id()
        return self._top_k(
            stored(
                _quantise(queries_df, query_id, vector, self.scale).withColumn(
                    "row", query_row_id
                )
            ),
            k,
        )

    def _top_k(self, queries_df: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        boundaries = self.marks
        rows_per_block = max(BLOCK_COMPONENTS // len(self.marks), 1)
        num_query_blocks = max(ceil(queries_df.count() / rows_per_block), 1)
        num_index_blocks = max(
            ceil(self.rows.count() / rows_per_block),
            ceil(2 * core_count(queries_df.sparkSession) / num_query_blocks),
        )

        def group_by_tile(
            df: DataFrame, index_block: Column, query_block: Column
        ) -> GroupedData:
            tiled_df = df.withColumn("block", index_block).withColumn(
                "query_block", query_block
            )
            return tiled_df.groupBy("block", "query_block")

        def hash_to_block(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("row"), num_blocks).cast("int")

        def explode_block_ids(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        aliased_queries_df = queries_df.select(
            *(F.col(name).alias(name) for name in ("row", "id", "vector"))
        )
        cogrouped = group_by_tile(
            self.rows,
            hash_to_block(num_index_blocks),
            explode_block_ids(num_query_blocks),
        ).cogroup(
            group_by_tile(
                aliased_queries_df,
                explode_block_ids(num_index_blocks),
                hash_to_block(num_query_blocks),
            )
        )
        candidates_df = cogrouped.applyInArrow(
            lambda index_block, query_block: _search_tile(
                index_block, query_block, boundaries, k
            ),
            "query_row bigint, query_id bigint, vec_id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def build_approximation_file(
    vectors_df: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    bits: int = 6,
) -> ApproximationFile:
    """Build an index with ``2 ** bits`` cells per dimension, quantising each component ``x`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short and empty vectors are
    treated as zero-padded. Components and scores are clamped to ``[-LARGEST, LARGEST]``. Duplicate rows remain separate
    candidates. Other columns are ignored, and empty input produces an index that returns no matches.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")
    quantised_df = _quantise(vectors_df, vec_id, vector, scale)
    boundaries = _compute_cell_boundaries(quantised_df, 1 << bits)

    def assign_cells(batch):
        matrix = _to_padded_matrix(batch, len(boundaries))
        cells = [
            np.searchsorted(edges[1:-1], column, "right")
            for edges, column in zip(boundaries, matrix.T, strict=True)
        ]
        return to_binary_array(
            np.array(cells, np.uint8).T.ravel(),
            np.arange(len(batch) + 1) * len(boundaries),
        )

    columns = {
        "cells": F.arrow_udf(assign_cells, "binary")("vector"),
        "row": F.monotonically_increasing_id(),
    }
    return ApproximationFile(
        stored(quantised_df.withColumns(columns)), boundaries, scale
    )


def compute_score_bounds(
    queries: np.ndarray, cells: np.ndarray, marks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield lower and upper bounds on every vector's score, based on the cell boundaries ``marks``."""
    dim_indices = np.arange(len(marks))
    low, high = (
        marks.astype(np.float64)[:, offset:][dim_indices, cells] for offset in (0, 1)
    )
    centres = (low + high) / 2
    radii = (high - low) / 2 + _ROUNDING * np.maximum(-low, high)
    batch_size = max(BOUNDS_AT_ONCE // len(cells), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(np.float64)
        midpoints = batch @ centres.T
        margins = np.abs(batch) @ radii.T
        yield from zip(
            *np.clip([midpoints - margins, midpoints + margins], -LARGEST, LARGEST),
            strict=True,
        )


def find_top_k_by_bounds(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` vectors with a finite bound, and the number of vectors scanned."""
    threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
    candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates])]
    top_indices = candidates[:0]
    scores = np.empty(0, np.int64)
    num_scanned = 0
    while num_scanned < len(candidates) and (
        len(top_indices) < k or upper[candidates[num_scanned]] >= scores[-1]
    ):
        batch = candidates[num_scanned : num_scanned + max(k, num_scanned // 2)]
        top_indices = np.concatenate([top_indices, batch])
        scores = np.concatenate(
            [scores, _compute_inner_products(vectors[batch], query)]
        )
        order = np.lexsort((ids[top_indices], -scores))[:k]
        top_indices = top_indices[order]
        scores = scores[order]
        num_scanned = num_scanned + len(batch)
    return top_indices, scores, num_scanned


def _compute_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if float(np.abs(vectors).max()) * np.abs(query).sum(dtype=np.float64) < LARGEST / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), -LARGEST, LARGEST
    ).astype(np.int64)


def _quantise(
    rows: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    def quantise_component(component: Column) -> Column:
        return F.floor(
            F.greatest(
                F.least(component * scale, F.lit(float(LARGEST))),
                F.lit(-float(LARGEST)),
            )
        )

    rows = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so this comparison also filters out NaN.
    valid_df = rows.filter(
        F.isnotnull("id") & F.forall("vector", lambda component: F.abs(component) < inf)
    )
    return valid_df.withColumn("vector", F.transform("vector", quantise_component))


def _compute_cell_boundaries(rows: DataFrame, cells: int) -> np.ndarray:
    """Compute approximate quantiles per dimension. The outer boundaries are exact and extend to cover zero padding."""
    quantile_levels = literal_array(
        [cell / cells for cell in range(1, cells)], "double"
    )
    by_dimension = rows.select(
        F.posexplode("vector").alias("dimension", "value")
    ).groupBy("dimension")
    stats = by_dimension.agg(
        F.min("value"),
        F.percentile_approx("value", quantile_levels, 4 * cells),
        F.max("value"),
    ).collect()
    boundaries = [
        [min(min_value, 0), *quantiles, max(max_value, 0)]
        for _, min_value, quantiles, max_value in sorted(stats)
    ]
    return np.array(boundaries or [[0] * (cells + 1)], np.int64)


def _to_padded_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Extra query components are truncated, as they would be multiplied by zero."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=num_dims)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _search_tile(
    index_block: pa.Table, query_block: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if index_block.num_rows and query_block.num_rows:
        row_ids = index_block["row"].to_numpy()
        vec_ids = index_block["id"].to_numpy()
        vectors, query_vectors = (
            _to_padded_matrix(table["vector"].combine_chunks(), len(marks))
            for table in (index_block, query_block)
        )
        cells = get_bytes_and_offsets(index_block["cells"].combine_chunks())[0].reshape(
            vectors.shape
        )
        query_records = zip(
            query_block["row"].to_numpy(),
            query_block["id"].to_numpy(),
            query_vectors,
            strict=True,
        )
        for (query_row_id, query_id, query), (lower, upper) in zip(
            query_records,
            compute_score_bounds(query_vectors, cells, marks),
            strict=True,
        ):
            lower[row_ids == query_row_id] = upper[row_ids == query_row_id] = -np.inf
            top_indices, scores, _ = find_top_k_by_bounds(
                query, vectors, vec_ids, lower, upper, k
            )
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        query_row_id, query_id, vec_ids[top_indices], scores
                    )
                )
            )
    return pa.table(
        list(np.hstack(results)), names=["query_row", "query_id", "vec_id", "score"]
    )
