"""Deterministic random sampling and splitting.

Each row's random value is a hash of the seed and its ``keys``, which must uniquely identify the row. Results are
therefore reproducible regardless of partitioning, without requiring an extra shuffle or sort.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.functions.numbers import poisson_draw, uniform_draw
from pipeworks.operators.ranking import top_rows


def sample_fraction(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    seed: int,
    *,
    replace: bool = False,
) -> DataFrame:
    """Sample at rate ``fraction`` (Bernoulli, or Poisson with ``replace``). ``copies`` holds each row's draw count."""
    if not replace and not 0 <= fraction <= 1:
        raise ValueError("Without replacement the fraction must lie between 0 and 1")
    draw = F.col("_draw")
    copies = poisson_draw(draw, fraction) if replace else (draw < fraction).cast("int")
    sampled = df.withColumn(
        "_draw", uniform_draw(seed, F.lit(replace), *keys)
    ).withColumn("copies", copies)
    return sampled.filter(F.col("copies") > 0).drop("_draw")


def sample_exactly(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, *, replace: bool = False
) -> DataFrame:
    """Sample ``size`` rows, numbered in ``draw_no``. Without ``replace``, return all rows if there are fewer."""
    random_order = [uniform_draw(seed, F.lit(replace), *keys), *keys]
    if not replace:
        return top_rows(df, random_order, size, "draw_no")

    # Sample row indices to determine which draws repeat, then map each distinct index to the next row in random order.
    row_count = df.count()
    rng = random.Random(seed)
    ranks = {}
    drawn_ranks = [
        ranks.setdefault(rng.randrange(row_count), len(ranks) + 1)
        for _ in range(size if row_count else 0)
    ]
    draws = df.sparkSession.range(1).select(
        F.posexplode(F.lit(drawn_ranks).cast("array<int>")).alias("draw_no", "_place")
    )
    sampled = top_rows(df, random_order, len(ranks), "_place").join(draws, "_place")
    return sampled.select(*df.columns, (F.col("draw_no") + 1).alias("draw_no"))


def random_split(
    df: DataFrame, keys: Sequence[str], weights: Sequence[float], seed: int
) -> DataFrame:
    """Assign rows to weighted splits, adding a uniform random value ``draw`` and the 1-based ``split_no``."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("Weights must not be negative or all zero")
    bounds = [
        cumulative_weight / sum(weights)
        for cumulative_weight in accumulate(weights[:-1])
    ]
    split_no = sum(((F.col("draw") >= bound).cast("int") for bound in bounds), F.lit(1))
    return df.withColumn("draw", uniform_draw(seed, *keys)).withColumn(
        "split_no", split_no
    )
