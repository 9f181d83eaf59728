from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pipeworks.llm.mixing import cyclic_weights, named_weights, plan_mixture
from tests.inspecting import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sized(spark):
    """Build sources of total size 400,000, 100,000 and 100,000, with enough rows to force boundary bucket refinement."""
    source_expr = "CASE id % 6 WHEN 0 THEN 'b' WHEN 1 THEN NULL ELSE 'a' END AS source"
    return spark.range(60_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id DIV 6 % 10 * 2 AS size"
    )


@pytest.fixture(scope="module")
def mix(sized):
    return plan_mixture(
        sized,
        cyclic_weights([3, 1, 2]),
        [0.3, 1.5],
        size=F.col("size"),
        identity=["doc_id"],
    )


def test_budget_above_two_epochs_is_redistributed_by_weight(mix):
    targets = {(row.share, row.source): row.target for row in mix.plan.collect()}
    small_targets = {"a": 90_000, "b": 30_000, None: 60_000}
    large_targets = {"a": 525_000, "b": 175_000, None: 200_000}
    expected = {
        (share, source): by_source[source]
        for share, by_source in ((0.3, small_targets), (1.5, large_targets))
        for source in by_source
    }
    assert targets == pytest.approx(expected)


def test_threshold_samples_match_hash_order_and_are_nested(sized, mix):
    copies = {}
    for share in mix.shares:
        rows_by_source = defaultdict(list)
        for row in mix.with_copies(sized, share).orderBy(mix.draw).collect():
            rows_by_source[row.source].append(row)
            copies[share, row.doc_id] = row.copies
        for rows in rows_by_source.values():
            cumulative_sizes = list(
                accumulate((row.size for row in rows * 2), initial=0)
            )
            n_sampled = min(
                range(len(cumulative_sizes)),
                key=lambda n: (abs(cumulative_sizes[n] - round(rows[0].target)), -n),
            )
            epochs, remainder = divmod(n_sampled, len(rows))
            assert [row.copies for row in rows] == [
                epochs + (index < remainder) for index in range(len(rows))
            ]
    assert all(copies[0.3, doc_id] <= copies[1.5, doc_id] for doc_id in range(60_000))


def test_documents_are_neither_sorted_nor_shuffled(sized, mix):
    plan = get_physical_plan(mix.take(sized, 1.5))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_handles_edge_case_rows(table):
    rows = [
        (1, None, "blank"),
        (2, " \t", "blank"),
        (None, generate_text(50_000, 1), None),
        (4, "x y", "unwanted"),
    ]
    rows += [(3, "one two", "a")] * 2
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    mix = plan_mixture(docs_df, named_weights({"blank": 1, "a": 1, None: 1}), [5])
    sampled_df = mix.take(docs_df, 5)
    assert sampled_df.columns == docs_df.columns and preserves_conflicting_columns(
        sampled_df.collect()
    )
    assert Counter(row.doc_id for row in sampled_df.collect()) == {None: 2, 3: 4}
    assert (
        mix.with_copies(table(DOCUMENT_SCHEMA, (9, "new", "unseen")), 5).first().copies
        == 0
    )
    with pytest.raises(ValueError):
        mix.take(docs_df, 1)


def test_empty_input_returns_no_rows(table):
    assert (
        plan_mixture(table(DOCUMENT_SCHEMA), cyclic_weights([1]), [1])
        .take(table(DOCUMENT_SCHEMA), 1)
        .collect()
        == []
    )
