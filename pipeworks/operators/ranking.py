"""Select the top N rows globally or per group. Each task keeps only its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.operators.skew import row_hash
from pipeworks.session import get_shuffle_partitions

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SHARE = "_share"


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, numbered from 1 in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group. With ``keep_ties``, tied rows share a rank and are all kept.

    Spark prunes rows before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default
    1,000). For larger ``n``, each group is salted into one bucket per shuffle partition, and only the top rows of each
    bucket enter the final ranking.
    """
    rank_expr = F.rank() if keep_ties else F.row_number()

    def select_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            rank_expr.over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted = df.withColumn(
            _SHARE, F.pmod(row_hash(df), F.lit(get_shuffle_partitions(df.sparkSession)))
        )
        df = select_top_n(salted, *keys, _SHARE).drop(_SHARE, rank_col)
    return select_top_n(df, *keys)
