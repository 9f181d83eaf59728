"""Reshape DataFrames: pivot, flatten, cross-tabulate, recode and mask."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipeworks.functions.masking import MaskRule
from pipeworks.operators.joins import lookup_join
from pipeworks.session import get_shuffle_partitions
from pipeworks.sources.records import from_records
from pipeworks.storage import checkpoint_to_parquet

PIVOT_MAX_VALUES_CONF = "spark.sql.pivotMaxValues"
# Lookups in a map literal are linear scans, so larger mappings use a join instead.
MAX_INLINE_ENTRIES = 64


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_cols: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column],
    pivot_values: Sequence[tuple] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per combination of ``pivot_cols`` values. Empty cells are null.

    Column names join the pivot values with ``_``; case-insensitive collisions get a numeric suffix. Every key keeps its
    row, even if all its cells are empty. Pass ``pivot_values`` to skip the scan for distinct values, which is capped at
    ``spark.sql.pivotMaxValues`` as in Spark. Unlike ``GroupedData.pivot``, this shuffles only once.
    """
    if pivot_values is None:
        max_values = int(df.sparkSession.conf.get(PIVOT_MAX_VALUES_CONF))
        pivot_values = (
            df.select(*pivot_cols).distinct().orderBy(*pivot_cols).take(max_values + 1)
        )
        if len(pivot_values) > max_values:
            raise ValueError(
                f"A pivot finds at most {max_values} headings; list them or raise {PIVOT_MAX_VALUES_CONF}"
            )
    if not pivot_values:
        return df.select(*keys).distinct()
    used_names = {key.lower() for key in keys}

    def make_unique_name(values: tuple) -> str:
        base_name = name = "_".join(
            "null" if value is None else str(value) for value in values
        )
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        return name

    def build_pivot_column(values: tuple) -> Column:
        matches = reduce(
            and_,
            (
                F.col(column).eqNullSafe(value)
                for column, value in zip(pivot_cols, values, strict=True)
            ),
        )
        return agg_func(F.when(matches, F.col(value_col))).alias(
            make_unique_name(values)
        )

    return df.groupBy(*keys).agg(*map(build_pivot_column, pivot_values))


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot ``value_cols`` into ``(col_name, col_value)`` rows, keeping nulls. Mixed types require ``value_type``."""
    if value_type:
        df = df.withColumns(
            {column: F.col(column).cast(value_type) for column in value_cols}
        )
    return df.unpivot(list(id_cols), list(value_cols), "col_name", "col_value")


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named ``parent_field``. A null struct produces null fields."""

    def iter_leaf_columns(
        parent: DataFrame | Column, schema: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    parent[field.name], field.dataType, prefix + field.name + separator
                )
            else:
                yield parent[field.name].alias(prefix + field.name)

    return df.select(*iter_leaf_columns(df, df.schema, ""))


def flatten_array(
    df: DataFrame, column: str, position_col: str, *, keep_empty: bool = False
) -> DataFrame:
    """Explode an array into one flattened row per element, with its 1-based index in ``position_col``.

    Rows with a null or empty array are dropped unless ``keep_empty`` is set.
    """
    elements = (F.posexplode_outer if keep_empty else F.posexplode)(column).alias(
        position_col, column
    )
    exploded = df.select(*(name for name in df.columns if name != column), elements)
    return flatten_structs(exploded.withColumn(position_col, F.col(position_col) + 1))


def count_combinations(
    df: DataFrame, left_col: str, right_col: str, count_col: str = "count"
) -> DataFrame:
    """Count rows for every combination of two columns' non-null values, filling missing combinations with 0.

    The Cartesian product uses distinct values only. ``left_col`` is hashed into buckets and ``right_col`` is replicated
    to every bucket, so the work is spread across tasks and neither set of values has to fit in a single task.
    """
    counts = checkpoint_to_parquet(
        df.groupBy(left_col, right_col).agg(F.count("*").alias(count_col))
    )
    num_buckets = get_shuffle_partitions(df.sparkSession)

    def bucket_distinct_values(column: str, bucket: Column) -> DataFrame:
        return counts.select(column).dropna().distinct().withColumn("_stripe", bucket)

    bucketed = bucket_distinct_values(
        left_col, F.pmod(F.hash(left_col), F.lit(num_buckets))
    )
    replicated = bucket_distinct_values(
        right_col, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    combinations = bucketed.join(replicated, "_stripe").drop("_stripe")
    return combinations.join(counts, [left_col, right_col], "left").fillna(
        {count_col: 0}
    )


def recode(
    df: DataFrame, column: str, mapping: Mapping, output_col: str, default=None
) -> DataFrame:
    """Add ``output_col`` by looking up ``column`` in ``mapping``, falling back to ``default``."""
    if len(mapping) <= MAX_INLINE_ENTRIES:
        lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
        mapped = df.withColumn(
            "_found",
            F.try_element_at(lookup, F.col(column)) if mapping else F.lit(None),
        )
    else:
        lookup = from_records(
            df.sparkSession,
            [{column: key, "_found": value} for key, value in mapping.items()],
        )
        mapped = lookup_join(df, lookup, [column])
    return mapped.withColumn(output_col, F.coalesce("_found", F.lit(default))).drop(
        "_found"
    )


def mask_columns(df: DataFrame, rules: Mapping[str, MaskRule]) -> DataFrame:
    """Apply each column's masking rule. Columns without a rule are dropped so that new columns cannot leak data."""
    return df.select(
        *(rule(F.col(column)).alias(column) for column, rule in rules.items())
    )
