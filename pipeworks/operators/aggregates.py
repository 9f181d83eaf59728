"""Grouped aggregations. Partial aggregation runs before the shuffle, so a hot key contributes one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate, for comparing tables without shuffling their rows."""
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)"))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def merge_sparse_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, keep: str = "first"
) -> DataFrame:
    """Merge each key's rows into one, keeping the ``first`` or ``last`` non-null value of each column."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    agg_func = F.min_by if keep == "first" else F.max_by
    value_cols = [column for column in df.columns if column not in (*keys, order_by)]
    return df.groupBy(*keys).agg(
        *(
            agg_func(column, F.when(F.col(column).isNotNull(), F.col(order_by))).alias(
                column
            )
            for column in value_cols
        )
    )


def aggregate_subtotals(
    df: DataFrame, dimensions: Sequence[str], *, cube: bool = False, **measures: Column
) -> DataFrame:
    """Sum ``measures`` over a rollup of ``dimensions``, or over every subset if ``cube`` is set.

    The ``level`` column holds the row's grouping dimensions joined with ``_``, or ``total`` for the grand total. It
    distinguishes subtotal nulls from nulls in the data. Subtotals are computed from the finest-grained aggregates
    instead of the input rows.
    """
    base_agg_df = df.groupBy(*dimensions).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    grouped = base_agg_df.cube(*dimensions) if cube else base_agg_df.rollup(*dimensions)
    grouping_label = F.concat_ws(
        "_",
        *(F.when(F.grouping(dimension) == 0, dimension) for dimension in dimensions),
    )
    level = F.when(grouping_label == "", "total").otherwise(grouping_label)
    totals_df = grouped.agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals_df.select("level", *dimensions, *measures)


def aggregate_time_windows(
    df: DataFrame,
    time_col: str,
    size: str,
    *,
    slide: str | None = None,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by time window and ``keys``. Rows with a null timestamp are dropped.

    Windows are aligned to the epoch, include ``window_start`` and exclude ``window_end``. They overlap if ``slide``
    is shorter than ``size``.
    """
    windowed_df = df.groupBy(F.window(time_col, size, slide), *keys).agg(
        *alias_columns(aggregates)
    )
    window_bounds = alias_columns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    return windowed_df.select(*window_bounds, *keys, *aggregates)


def compute_group_statistics(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute per-key counts, sums, min/max, mean, sample variance/stddev, and population skewness/excess kurtosis."""
    # Merging partial moments can give a tiny non-zero variance for constant values, so check min and max instead.
    has_variance = F.min(column) < F.max(column)
    variance = F.when(has_variance, F.var_samp(column)).when(F.count(column) > 1, 0.0)
    statistics = {
        "n_rows": F.count("*"),
        "n_values": F.count(column),
        "n_distinct": F.count_distinct(column),
        "total": F.sum(column),
        "distinct_total": F.sum_distinct(column),
        "min_value": F.min(column),
        "max_value": F.max(column),
        "mean": F.avg(column),
        "variance": variance,
        "stddev": F.sqrt(variance),
        "skewness": F.when(has_variance, F.skewness(column)),
        "kurtosis": F.when(has_variance, F.kurtosis(column)),
    }
    return df.groupBy(*keys).agg(*alias_columns(statistics))


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of count, mean, stddev, min and max per numeric column, like ``describe`` with numeric output."""

    def build_summary(column: str) -> Column:
        agg_funcs = {
            "n": F.count,
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min_value": F.min,
            "max_value": F.max,
        }
        return F.struct(
            F.lit(column).alias("col_name"),
            *(func(column).alias(name) for name, func in agg_funcs.items()),
        )

    return df.agg(F.array(*map(build_summary, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def aggregate_strings(
    df: DataFrame, keys: Sequence[str], column: str, separator: str
) -> DataFrame:
    """Concatenate and count each key's sorted non-null strings, both with and without duplicates.

    Duplicates are counted first and expanded last, so only a key's distinct values are shuffled to its task.
    """
    counts_df = df.groupBy(*keys, column).agg(F.count(column).alias("_copies"))
    entry = F.when(
        F.col(column).isNotNull(),
        F.struct(F.col(column).alias("text"), F.col("_copies").alias("copies")),
    )
    entries = F.sort_array(F.collect_list(entry))

    def expand_duplicates(item: Column) -> Column:
        return F.concat(
            item.text,
            F.repeat(
                F.concat(F.lit(separator), item.text), (item.copies - 1).cast("int")
            ),
        )

    return counts_df.groupBy(*keys).agg(
        F.array_join(F.transform(entries, expand_duplicates), separator).alias(
            "value_list"
        ),
        F.array_join(entries.text, separator).alias("value_set"),
        F.sum("_copies").alias("n_values"),
        F.count(column).alias("n_distinct"),
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_struct = F.struct(*(column for column in df.columns if column not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)
