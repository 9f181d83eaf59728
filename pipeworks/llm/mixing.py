"""Mix sources to target weights using hash-based threshold sampling.

Every document has a deterministic pseudo-random sampling hash (``draw``). A source meets its target with a number of
full passes, plus the documents whose hash is below a threshold. The threshold comes from a histogram of tokens by
source and hash bucket. Only the boundary bucket, where the budget is exhausted, is refined using the next bits of the
hash, so the documents are never sorted.

All budgets use the same hashes, so a smaller mixture is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.llm.frames import (
    ScratchDirectory,
    literal_array,
    literal_table,
    with_row_index,
    pack_columns,
    stored,
    unpack_columns,
)
from pipeworks.operators.joins import lookup_join
from pipeworks.operators.skew import join_key_metadata

# Takes one row per ``source`` with its ``source_size`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS, _BUCKET_BITS = 60, 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")

    def with_weight(sources: DataFrame) -> DataFrame:
        records = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weight_lookup = literal_table(
            sources.sparkSession, records, "source string, weight double"
        )
        return join_key_metadata(
            sources, F.broadcast(weight_lookup), ["source"]
        ).fillna(default_weight, ["weight"])

    return with_weight


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` cyclically to the sources in code point order, with the null source last."""

    def with_weight(sources: DataFrame) -> DataFrame:
        weight_index = (F.col("place") % len(weights)).cast("int")
        indexed = with_row_index(sources, [F.asc_nulls_last("source")], "place")
        return indexed.withColumn(
            "weight", F.get(literal_array(weights, "double"), weight_index)
        ).drop("place")

    return with_weight


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan. ``plan`` has the columns source, share, source_size, target, passes and threshold."""

    plan: DataFrame
    shares: tuple[float, ...]
    source: Column
    draw: Column

    def with_copies(self, docs: DataFrame, share: float) -> DataFrame:
        """Add ``copies`` (the number of times the row is sampled) and its source's ``source_size`` and ``target``.

        Existing columns with these names are overwritten. Sources missing from the plan get zero copies.
        """
        return unpack_columns(
            self._decide(docs, share), "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the sampled rows unchanged, repeating each one as many times as it is sampled."""
        return unpack_columns(
            self._decide(docs, share).withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
            )
        )

    def _decide(self, docs: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"The share {share} was not planned")
        packed = pack_columns(docs, source=self.source, draw=self.draw)
        joined = lookup_join(
            packed,
            self.plan.filter(F.col("share") == share),
            ["source"],
            null_safe=True,
        )
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return joined.withColumn("copies", F.zeroifnull(copies))


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    shares: Sequence[float],
    *,
    max_passes: float = 2.0,
    size: Column | None = None,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> MixturePlan:
    """Compute sampling thresholds for nested mixtures, each with a budget of ``share`` times the size of ``docs``.

    The budget is split by weight. Each source is capped at ``max_passes`` times its size, and the excess is
    redistributed to the other sources by weight. ``size`` defaults to the word count of ``text``. A source deviates
    from its target by at most half a document.

    Null is treated as a regular source. A null or empty text has size 0 and is sampled like any other document, but a
    source of size 0 contributes no rows. Sampling uses a hash of the ``identity`` columns, so it is deterministic, and
    rows with the same identity are sampled together as one document. An empty table produces an empty plan.
    """
    if not shares or min(shares) < 0 or max_passes <= 0:
        raise ValueError(
            "A mix needs at least one share, none negative, and a positive number of passes"
        )
    shares = tuple(dict.fromkeys(map(float, shares)))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *identity), 64 - _DRAW_BITS
    )
    size = F.zeroifnull(word_count("text") if size is None else size).cast("bigint")
    with ScratchDirectory(docs.sparkSession, "mix") as scratch:
        doc_hashes = scratch.store(
            docs.select(
                F.col(source).alias("source"),
                size.alias("size"),
                sample_hash.alias("draw"),
            )
        )
        histogram = scratch.store(
            _build_histogram(doc_hashes, ["source"], _DRAW_BITS - _BUCKET_BITS)
        )
        sources = scratch.store(
            weighting(
                histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
            )
        )
        targets = reduce(
            DataFrame.unionByName,
            (_compute_source_targets(sources, share, max_passes) for share in shares),
        )
        plan = join_key_metadata(
            targets,
            _compute_thresholds(scratch, doc_hashes, histogram, targets),
            ["source", "share"],
        )
        plan = stored(plan.drop("needed").fillna(0, ["threshold"]))
    return MixturePlan(plan, shares, F.col(source), sample_hash)


def _compute_source_targets(
    sources: DataFrame, share: float, max_passes: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise tokens per unit weight until uncapped sources cover the shortfall."""
    weight = F.col("weight")
    max_tokens = F.col("source_size") * float(max_passes)
    tokens_per_weight = 0.0
    while True:
        is_capped = max_tokens <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, max_tokens))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (share * total_tokens - capped_tokens)
                / uncapped_weight
            )
            <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_estimate
    target = F.least(max_tokens, weight * tokens_per_weight)
    passes = F.zeroifnull(F.floor(F.try_divide(target, "source_size"))).cast("int")
    remaining_tokens = F.round(target - passes * F.col("source_size")).cast("bigint")
    columns = {
        "share": F.lit(share),
        "target": target,
        "passes": passes,
        "needed": remaining_tokens,
    }
    return sources.withColumns(columns).drop("weight")


def _build_histogram(
    doc_hashes: DataFrame, keys: Sequence[str], shift: int
) -> DataFrame:
    buckets = doc_hashes.groupBy(*keys, F.shiftright("draw", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """For each source and share, return the bucket that exhausts the budget and the tokens still needed from it."""
    remaining_tokens = F.col("needed")
    bucket_tokens = F.col("tokens")
    preceding_tokens = (
        F.sum(bucket_tokens).over(
            Window.partitionBy("source", "share").orderBy("bucket")
        )
        - bucket_tokens
    )
    return histogram.withColumn("needed", remaining_tokens - preceding_tokens).filter(
        (remaining_tokens > 0) & (remaining_tokens <= bucket_tokens)
    )


def _compute_thresholds(
    scratch: ScratchDirectory,
    doc_hashes: DataFrame,
    histogram: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    keys = ["source", "share", "needed"]
    shift = _DRAW_BITS - _BUCKET_BITS
    histogram_with_targets = lookup_join(
        histogram, targets.select(*keys), ["source"], "inner", null_safe=True
    )
    boundary = scratch.store(_find_boundary_buckets(histogram_with_targets))
    while not boundary.filter(F.col("lowest") < F.col("highest")).isEmpty():
        bucketed = doc_hashes.withColumn("bucket", F.shiftright("draw", shift))
        boundary_docs = lookup_join(
            bucketed,
            boundary.select(*keys, "bucket"),
            ["source", "bucket"],
            "inner",
            null_safe=True,
        )
        shift -= _BUCKET_BITS
        boundary = scratch.store(
            _find_boundary_buckets(_build_histogram(boundary_docs, keys, shift))
        )
    should_round_up = 2 * F.col("needed") >= F.col("tokens")
    return boundary.select(
        "source",
        "share",
        (F.col("lowest") + should_round_up.cast("int")).alias("threshold"),
    )
