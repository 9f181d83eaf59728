"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Texts that share a sketch are candidate pairs, and a cluster is a connected component of the verified pairs. The result
is identical to verifying every pair in every bucket, but few pairs are actually generated:

1. Exact duplicates are collapsed into one *node*.
2. Each node in a bucket is verified only against the pivot, the bucket's most central node. This resolves groups of
   near duplicates of a single document.
3. In buckets that still span several clusters, each node counts its k-mers that occur in any other cluster, and hashes
   them into a bitmap (Sandes, Teodoro and Melo, 2020). Together these give an upper bound on the overlap of any
   cross-cluster pair, which prunes texts that only share boilerplate or differ in too many positions.
4. The remaining pairs are verified too. Their number is not capped, but large buckets are compared against
   progressively larger samples, so most nodes merge into the largest cluster long before being paired with all of it.

Per-bucket, per-k-mer and per-cluster aggregates are materialized before being joined back. Otherwise Spark cannot split
the skewed join keys.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pipeworks.functions.numbers import uniform_draw
from pipeworks.llm.batches import Batches, text_function
from pipeworks.llm.components import connected_components, with_component
from pipeworks.llm.frames import (
    ROW_KEY,
    ScratchDirectory,
    pack_columns,
    row_key,
    stored,
    unpack_columns,
)
from pipeworks.llm.order_minhash import OrderMinHash
from pipeworks.llm.words import decoded, hash_words, split_words

# Approximate number of nodes sampled per bucket in the first iteration, and the growth factor for each later one.
FIRST_WAVE, WAVE_GROWTH = 4096, 16

_BITMAP_LONGS = 16


def find_duplicate_clusters(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return doc_id, class_id (the cluster's smallest id) and class_size (its row count) for each row of ``docs``.

    Words are split on ASCII whitespace and compared case-insensitively. Texts with the same word sequence always share
    a cluster, as do duplicate rows and all null, empty and blank texts. A text with fewer than ``k`` words matches
    only exact duplicates. Texts are not truncated. Null ids are clustered normally, and class_id is null only if every
    id in the cluster is null. Other columns are ignored, and an empty table produces no rows.
    """
    return _cluster_documents(docs, minhash, doc_id, text).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row, one with the smallest id, per cluster from ``find_duplicate_clusters``."""
    representative_keys = (
        _cluster_documents(docs, minhash, doc_id, text)
        .filter("is_first")
        .select(*ROW_KEY)
        .distinct()
    )
    rows = pack_columns(docs, **row_key(doc_id, text)).dropDuplicates(list(ROW_KEY))
    return unpack_columns(rows.join(representative_keys, list(ROW_KEY), "semi"))


def _cluster_documents(
    docs: DataFrame, minhash: OrderMinHash, doc_id: str, text: str
) -> DataFrame:
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text")
    ).withColumns(row_key("doc_id", "text"))
    with ScratchDirectory(docs.sparkSession, "near_duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(rows, minhash))
        nodes = scratch.store(_deduplicate_exact(sketches))
        members = _find_bucket_members(nodes, scratch)
        words = scratch.store(
            _get_node_word_hashes(
                nodes.join(members.select("node").distinct(), "node"), rows
            )
        )

        def cluster_pairs(pairs: DataFrame) -> DataFrame:
            return connected_components(
                scratch.store(_verify_candidate_pairs(pairs, words, minhash)), scratch
            )

        pivot_pairs = (
            members.filter(F.col("node") != F.col("pivot"))
            .select("node", F.col("pivot").alias("other"))
            .distinct()
        )
        component_maps = [
            cluster_pairs(
                pivot_pairs.withColumns(
                    {"member": F.col("node"), "pivot": F.col("other")}
                )
            )
        ]
        non_pivots = with_component(
            members.filter(F.col("node") != F.col("pivot")), component_maps[0]
        )
        unresolved = scratch.store(
            _filter_cross_component_keys(non_pivots.drop("pivot"), "bucket", scratch)
        )
        unresolved, sample_size = (
            _with_overlap_bound(unresolved, words, minhash, scratch),
            FIRST_WAVE,
        )
        while True:
            bucket_stats = scratch.store(_summarise_buckets(unresolved))
            component_maps.append(
                cluster_pairs(
                    _generate_candidate_pairs(
                        unresolved.join(bucket_stats, "bucket"), minhash, sample_size
                    )
                )
            )
            large_buckets = bucket_stats.filter(F.col("nodes") > sample_size)
            if large_buckets.isEmpty():
                break
            unresolved = scratch.store(
                _merge_components(
                    unresolved.join(large_buckets, "bucket", "semi"), component_maps[-1]
                )
            )
            sample_size *= WAVE_GROWTH

        clustered = reduce(
            _merge_components,
            component_maps,
            nodes.withColumn("component", F.col("node")),
        )
        return _build_cluster_assignments(
            sketches,
            scratch.store(clustered.select("digest", "first", "copies", "component")),
            scratch,
        )


def _compute_word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(
        hash_words(map(str.lower, decoded(words.vocabulary)))[words.codes],
        words.bounds[1:-1],
    )


def _compute_sketches(rows: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_document(words: np.ndarray) -> tuple:
        kmers = minhash.kmers(words)
        return xxh3_128_digest(words), len(kmers), minhash.buckets(kmers)

    def order_minhash(texts: pa.Array) -> list[tuple]:
        return [sketch_document(words) for words in _compute_word_hashes(texts)]

    sketch = text_function(
        order_minhash, "struct<digest binary, size int, buckets array<bigint>>"
    )("text")
    return rows.withColumn("sketch", sketch).select("doc_id", *ROW_KEY, "sketch.*")


def _deduplicate_exact(sketches: DataFrame) -> DataFrame:
    nodes = sketches.groupBy("digest", "size").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)).alias(
            "first"
        ),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_bucket_members(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the members and pivot of each bucket that has more than one node.

    The pivot is the member with the most sketch collisions, typically the original of many near duplicates.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = scratch.store(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    centrality = F.sum(F.col("crowd") - 1).over(Window.partitionBy("node"))
    members = scratch.store(
        node_buckets.join(bucket_sizes, "bucket")
        .withColumn("centrality", centrality)
        .drop("crowd")
    )
    pivots = scratch.store(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("pivot")
        )
    )
    return scratch.store(members.drop("centrality").join(pivots, "bucket"))


def _get_node_word_hashes(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    def encode_word_hashes(texts: pa.Array) -> list[bytes]:
        return [words.tobytes() for words in _compute_word_hashes(texts)]

    texts = rows.join(
        nodes.select(
            "node", *(F.col("first")[key_col].alias(key_col) for key_col in ROW_KEY)
        ),
        list(ROW_KEY),
    )
    return texts.dropDuplicates(["node"]).select(
        "node", text_function(encode_word_hashes, "binary")("text").alias("words")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return ``member`` and ``pivot`` for the pairs whose ``node`` and ``other`` are near duplicates."""

    def filter_matches(batches: Batches) -> Batches:
        for batch in batches:
            pair_hashes = (
                map(_decode_hashes, batch[column])
                for column in ("words", "other_words")
            )
            yield batch.select(["member", "pivot"]).filter(
                pa.array(map(minhash.links, *pair_hashes), pa.bool_())
            )

    joined = pairs.join(words, "node").join(words.toDF("other", "other_words"), "other")
    return joined.select("member", "pivot", "words", "other_words").mapInArrow(
        filter_matches, "member bigint, pivot bigint"
    )


def _merge_components(rows: DataFrame, merger: DataFrame) -> DataFrame:
    return with_component(
        rows.withColumnRenamed("component", "earlier"), merger, "earlier"
    ).drop("earlier")


def _filter_cross_component_keys(
    rows: DataFrame, key: str, scratch: ScratchDirectory
) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    shared_keys = (
        rows.groupBy(key)
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return rows.join(scratch.store(shared_keys), key, "semi")


def _with_overlap_bound(
    unresolved: DataFrame,
    words: DataFrame,
    minhash: OrderMinHash,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Keep the nodes that can still match and summarise the k-mers they share with other components' unresolved nodes.

    ``shared`` counts those k-mers. Each one flips a bit in ``bitmap``, so the Hamming distance between two bitmaps is
    a lower bound on the number of k-mers in which the nodes differ.
    """

    def compute_kmers(encoded_words: pa.Array) -> list[np.ndarray]:
        return [
            minhash.kmers(_decode_hashes(value)).view(np.int64)
            for value in encoded_words
        ]

    nodes = unresolved.select("node", "component").distinct().join(words, "node")
    kmer = F.explode_outer(
        text_function(compute_kmers, "array<bigint>")("words")
    ).alias("kmer")
    shared_kmers = _filter_cross_component_keys(
        scratch.store(nodes.select("node", "component", kmer)), "kmer", scratch
    )
    bitmap = F.array(
        *(
            F.bit_xor(_kmer_bit_mask(F.col("kmer"), index))
            for index in range(_BITMAP_LONGS)
        )
    )
    bounded = unresolved.join(
        shared_kmers.groupBy("node").agg(
            F.count("*").alias("shared"), bitmap.alias("bitmap")
        ),
        "node",
    )
    return scratch.store(
        bounded.filter(
            F.col("shared") >= minhash.least_overlap(F.col("size"), F.col("shared"))
        )
    )


def _kmer_bit_mask(kmer: Column, index: int) -> Column:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(kmer), F.lit(64))
    )
    return F.when(
        F.pmod(F.shiftright(kmer, 32), F.lit(_BITMAP_LONGS)) == index, bit
    ).otherwise(0)


def _summarise_buckets(unresolved: DataFrame) -> DataFrame:
    component_stats = unresolved.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"), F.min("size").alias("smallest")
    )
    return component_stats.groupBy("bucket").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("main"),
        F.sum("nodes").alias("nodes"),
        F.min("smallest").alias("smallest"),
    )


def _generate_candidate_pairs(
    members: DataFrame, minhash: OrderMinHash, sample_size: int
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass the overlap bound. Its largest component is not self-joined."""
    size, shared = F.col("size"), F.col("shared")
    eligible = members.filter(shared >= minhash.least_overlap(size, F.col("smallest")))
    minority_nodes = eligible.filter(
        F.col("component") != F.col("main")
    ).withColumnRenamed("component", "member")
    sampled = eligible.filter(uniform_draw(0, "node") * F.col("nodes") < sample_size)
    sampled = sampled.select("bucket", "node", "component", "size", "shared", "bitmap")
    sampled = sampled.toDF(
        "bucket", "other", "pivot", "other_size", "other_shared", "other_bitmap"
    )

    is_canonical_pair = (F.col("pivot") == F.col("main")) | (
        F.col("pivot") < F.col("member")
    )
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i]))
        for i in range(_BITMAP_LONGS)
    )
    max_overlap = F.least(
        shared, "other_shared", (shared + F.col("other_shared") - hamming_distance) / 2
    )
    is_candidate = is_canonical_pair & (
        max_overlap >= minhash.least_overlap(size, F.col("other_size"))
    )
    return (
        minority_nodes.join(sampled, "bucket")
        .filter(is_candidate)
        .select("node", "other", "member", "pivot")
        .distinct()
    )


def _build_cluster_assignments(
    sketches: DataFrame, nodes: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    rows = sketches.join(
        nodes.select("digest", "component").join(scratch.store(clusters), "component"),
        "digest",
    )
    is_first = F.struct(*ROW_KEY) == F.col("first").dropFields("unnamed", "doc_id")
    cluster_id = F.col("first.doc_id").alias("class_id")
    return stored(
        rows.select(
            "doc_id", *ROW_KEY, cluster_id, "class_size", is_first.alias("is_first")
        )
    )


def _decode_hashes(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.uint64)
