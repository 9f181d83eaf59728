"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.frames import ScratchDirectory


def connected_components(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Find the connected components of a materialized edge list with integer columns ``member`` and ``pivot``.

    Returns ``node`` and ``component``, the id of a representative node. A node not in the result represents itself.

    Each iteration contracts every member into one of its pivots, so star graphs collapse in one step. The remaining
    edges are then oriented by a new random order, which removes a constant fraction of the nodes per iteration for any
    graph topology. No step collects a node's adjacency list.
    """
    mappings = []
    for iteration in count():
        mappings.append(scratch.store(_select_pivots(edges_df, iteration)))
        contracted_df = with_component(
            with_component(edges_df, mappings[-1], "member", "one"),
            mappings[-1],
            "pivot",
            "other",
        )
        endpoints = F.sort_array(
            F.transform(
                F.array("one", "other"),
                lambda node: _node_rank_key(node, iteration + 1),
            )
        )["node"]
        remaining_df = contracted_df.filter(F.col("one") != F.col("other")).select(
            endpoints[1].alias("member"), endpoints[0].alias("pivot")
        )
        edges_df = scratch.store(remaining_df.distinct())
        if edges_df.isEmpty():
            break

    components_df = mappings.pop()
    while mappings:
        mapping_df = mappings.pop()
        resolved_df = with_component(
            mapping_df.withColumnRenamed("component", "via"), components_df, "via"
        ).drop("via")
        components_df = scratch.store(
            resolved_df.unionByName(components_df.join(mapping_df, "node", "anti"))
        )
    return components_df


def with_component(
    df: DataFrame,
    components_df: DataFrame,
    node_column: str = "node",
    output_column: str = "component",
) -> DataFrame:
    """Add the component id of ``node_column`` as ``output_column``, defaulting to the node's own id."""
    lookup_df = components_df.select(
        F.col("node").alias(node_column), F.col("component").alias(output_column)
    )
    return df.join(lookup_df, node_column, "left").withColumn(
        output_column, F.coalesce(output_column, node_column)
    )


def _select_pivots(edges_df: DataFrame, iteration: int) -> DataFrame:
    min_hash_pivot = F.min_by("pivot", F.xxhash64(F.lit(iteration), "pivot"))
    return edges_df.groupBy(F.col("member").alias("node")).agg(
        min_hash_pivot.alias("component")
    )


def _node_rank_key(node: Column, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node).alias("rank"), node.alias("node")
    )
