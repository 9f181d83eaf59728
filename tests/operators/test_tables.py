"""Tests for aggregation, reshaping, sampling, set operations and views."""

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from pipeworks.functions.masking import redacted
from pipeworks.operators import aggregates, ranking, reshape, sampling, views
from pipeworks.session import temporary_settings
from tests.comparing import assert_same_rows, to_tuples
from tests.inspecting import get_physical_plan


@pytest.mark.parametrize(
    ("keep", "expected"), [("first", ("a", "", "y")), ("last", ("a", "x", "z"))]
)
def test_sparse_rows_merge_column_by_column(table, keep, expected):
    rows = [(3, "a", None, "z"), (1, "a", "", None), (2, "a", "x", "y")]
    sparse_df = table("n int, key string, p string, q string", *rows)
    assert to_tuples(aggregates.merge_sparse_rows(sparse_df, ["key"], "n", keep)) == [
        expected
    ]


def test_subtotals_distinguish_rollup_nulls_from_null_values(table):
    totals_df = aggregates.aggregate_subtotals(
        table("a string, b string", (None, None), ("x", None)), ["a", "b"], n=F.lit(1)
    )
    detail_rows = [("a_b", None, None, 1), ("a_b", "x", None, 1)]
    assert_same_rows(
        totals_df,
        [
            *detail_rows,
            ("a", None, None, 1),
            ("a", "x", None, 1),
            ("total", None, None, 2),
        ],
    )


def test_constant_values_have_zero_variance_and_null_skewness_and_kurtosis(spark):
    constant_df = spark.range(0, 1000, 1, 7).select(
        F.lit("k").alias("key"), F.lit(0.1).alias("value")
    )
    statistics_df = aggregates.compute_group_statistics(constant_df, ["key"], "value")
    assert to_tuples(statistics_df.select("variance", "skewness", "kurtosis")) == [
        (0.0, None, None)
    ]


def test_fingerprint_detects_null_position_and_duplicates_but_ignores_row_order(table):
    def compute_fingerprint(*rows):
        return (
            table("a int, b int", *rows)
            .agg(aggregates.fingerprint(["a", "b"]))
            .first()[0]
        )

    assert compute_fingerprint((1, None), (2, 3)) == compute_fingerprint(
        (2, 3), (1, None)
    )
    assert (
        len(
            {
                compute_fingerprint((1, None)),
                compute_fingerprint((None, 1)),
                compute_fingerprint((1, None), (1, None)),
            }
        )
        == 3
    )


def test_top_per_group_prunes_rows_before_shuffle(table):
    df = table("key int, value int", (1, 5), (1, 5), (1, 4), (2, 1))
    assert_same_rows(
        ranking.top_per_group(df, ["key"], [F.desc("value")], 1), [(1, 5, 1), (2, 1, 1)]
    )
    with_ties_df = ranking.top_per_group(
        df, ["key"], [F.desc("value")], 1, keep_ties=True
    )
    assert_same_rows(with_ties_df, [(1, 5, 1), (1, 5, 1), (2, 1, 1)])
    assert "1, Partial" in get_physical_plan(with_ties_df)


@pytest.mark.parametrize("keep_ties", [False, True])
def test_top_per_group_salts_hot_key_for_large_limit(spark, keep_ties):
    df = spark.range(0, 30_000, 1, 4).select(
        (F.col("id") < 50).alias("key"), (F.col("id") % 4001).alias("value")
    )
    rank_expr = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy("key").orderBy(F.desc("value"))
    )
    top_df = ranking.top_per_group(
        df, ["key"], [F.desc("value")], 1500, keep_ties=keep_ties
    )
    assert_same_rows(
        top_df, to_tuples(df.withColumn("place", rank_expr).filter("place <= 1500"))
    )
    assert re.search(r"hashpartitioning\(key#\d+, _share", get_physical_plan(top_df))


def test_pivot_infers_values_or_preserves_all_keys_with_explicit_values(table):
    df = table(
        "key int, a string, b int, value int",
        (1, "x", 1, 2),
        (1, "x", 1, 3),
        (2, None, 2, 4),
    )
    pivoted_df = reshape.pivot(df, ["key"], ["a", "b"], "value", F.sum)
    assert pivoted_df.columns == ["key", "null_2", "x_1"]
    assert_same_rows(pivoted_df, [(1, None, 5), (2, 4, None)])
    assert_same_rows(
        reshape.pivot(df, ["key"], ["a"], "value", F.max, [("x",)]), [(1, 3), (2, None)]
    )


def test_pivot_respects_session_max_values(spark):
    assert (
        len(reshape.pivot(spark.range(1001), [], ["id"], "id", F.sum).columns) == 1001
    )
    with temporary_settings(spark, {reshape.PIVOT_MAX_VALUES_CONF: "5"}), pytest.raises(
        ValueError, match="at most 5"
    ):
        reshape.pivot(spark.range(6), [], ["id"], "id", F.sum)


def test_pivot_resolves_column_name_collisions(table):
    df = table(
        "key int, a string, value int",
        *((1, name, 1) for name in ("F", "f", "f_2", "Key", "null", None)),
    )
    columns = reshape.pivot(df, ["key"], ["a"], "value", F.sum).columns
    assert columns == ["key", "null", "F", "Key_2", "f_2", "f_2_2", "null_2"]


def test_unpivot_preserves_nulls_and_signs(table):
    unpivoted_df = reshape.unpivot(
        table("id int, n int, t string", (1, -2, None)), ["id"], ["n", "t"], "string"
    )
    assert to_tuples(unpivoted_df) == [(1, "n", "-2"), (1, "t", None)]


def test_flatten_array_expands_nested_structs(table):
    df = table(
        "id int, items array<struct<a: struct<b: int>>>",
        (1, [{"a": {"b": 5}}, None]),
        (2, []),
    )
    flattened_df = reshape.flatten_array(df, "items", "n")
    assert flattened_df.columns == ["id", "n", "items_a_b"] and to_tuples(
        flattened_df
    ) == [(1, 1, 5), (1, 2, None)]
    assert (2, None, None) in to_tuples(
        reshape.flatten_array(df, "items", "n", keep_empty=True)
    )


@pytest.mark.parametrize("size", [0, 2, reshape.MAX_INLINE_ENTRIES + 1])
def test_recode_is_consistent_across_mapping_sizes(table, size):
    mapping = {f"c{i}": f"v{i}" for i in range(size)}
    codes = ["c1", "C1", None]
    recoded_df = reshape.recode(
        table("code string", *zip(codes)), "code", mapping, "label", default="?"
    )
    assert_same_rows(recoded_df, [(code, mapping.get(code, "?")) for code in codes])


def test_columns_without_masking_rule_are_dropped(table):
    assert to_tuples(
        reshape.mask_columns(table("a string, b string", ("x", "y")), {"a": redacted()})
    ) == [("REDACTED",)]


@pytest.mark.parametrize("replace", [False, True])
def test_samples_depend_on_seed_but_not_partitioning(spark, replace):
    def draw_samples(num_partitions: int, seed: int) -> tuple[Counter, Counter]:
        df = spark.range(0, 500, 1, num_partitions)
        fraction_sample_df = sampling.sample_fraction(
            df, ["id"], 0.3, seed, replace=replace
        )
        exact_sample_df = sampling.sample_exactly(df, ["id"], 9, seed, replace=replace)
        return Counter(to_tuples(fraction_sample_df)), Counter(
            to_tuples(exact_sample_df)
        )

    assert draw_samples(1, seed=1) == draw_samples(7, seed=1) != draw_samples(7, seed=2)


def test_sample_exactly_handles_table_smaller_than_sample_size(spark):
    assert sampling.sample_exactly(spark.range(3), ["id"], 5, 1).count() == 3
    assert sampling.sample_exactly(spark.range(0), ["id"], 5, 1, replace=True).isEmpty()
    sampled_rows = to_tuples(
        sampling.sample_exactly(spark.range(3), ["id"], 900, 1, replace=True)
    )
    assert sorted(draw_no for _, draw_no in sampled_rows) == list(range(1, 901))
    assert all(
        240 < count < 360
        for count in Counter(row_id for row_id, _ in sampled_rows).values()
    )


def test_random_split_respects_weights(spark):
    sizes = dict(
        to_tuples(
            sampling.random_split(spark.range(40_000), ["id"], [1, 0, 3], 4)
            .groupBy("split_no")
            .count()
        )
    )
    assert sizes == pytest.approx({1: 10_000, 3: 30_000}, abs=400)


def test_only_shared_view_is_visible_to_other_sessions(spark):
    df = spark.range(3)
    other_session = spark.newSession()
    with views.session_view(df, "numbers") as session_view_name, views.shared_view(
        df, "numbers"
    ) as shared_view_name:
        assert session_view_name in [table.name for table in spark.catalog.listTables()]
        assert_same_rows(
            other_session.table(shared_view_name), spark.table(session_view_name)
        )
        with pytest.raises(AnalysisException):
            other_session.table(session_view_name)
    assert not spark.catalog.tableExists(
        session_view_name
    ) and not spark.catalog.tableExists(shared_view_name)


def test_sql_result_is_usable_after_temp_views_are_dropped(spark):
    result_df = views.run_sql(
        "SELECT id FROM a WHERE id IN (SELECT id + 1 FROM b)",
        a=spark.range(3),
        b=spark.range(1),
    )
    assert to_tuples(result_df.filter("id > 0")) == [(1,)]
