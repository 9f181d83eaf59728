import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from pipeworks.operators import custom
from pipeworks.session import temporary_settings
from tests.comparing import assert_same_rows, to_tuples


def test_scalar_udf_preserves_integer_precision_and_nulls(spark, table):
    successor = custom.register_udf(
        spark, "successor", lambda n: n and n + 1, "bigint", vectorized=False
    )
    result_df = table("n bigint", (2**62 + 1,), (None,)).select(
        successor("n").alias("direct"), F.expr("successor(n)")
    )
    assert to_tuples(result_df) == [(2**62 + 2, 2**62 + 2), (None, None)]


def test_map_partitions_calls_function_once_per_partition(spark):
    def count_rows(partition_id, batches):
        yield pa.record_batch(
            {
                "slice_no": [partition_id],
                "rows": [sum(batch.num_rows for batch in batches)],
            }
        )

    counts_df = custom.map_partitions_with_index(
        spark.range(0, 75_000, 1, 3), count_rows, "slice_no bigint, rows bigint"
    )
    assert_same_rows(counts_df, [(0, 25_000), (1, 25_000), (2, 25_000)])


@pytest.mark.parametrize("keys", [[], ["few"], ["few", "many"]])
def test_reduce_by_key_matches_builtin_aggregates(spark, monkeypatch, keys):
    def combine(left, right):
        return {
            "total": pc.add(left["total"], right["total"]),
            "top": pc.max_element_wise(left["top"], right["top"]),
        }

    columns = (
        "nullif(id % 3, 0) AS few",
        "string(id % 701) AS many",
        "id AS total",
        "string(id) AS top",
    )
    df = spark.range(0, 9001, 1, 4).selectExpr(*columns).select(*keys, "total", "top")
    monkeypatch.setattr(custom, "FOLD_ROWS", 300)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert_same_rows(
            custom.reduce_by_key(df, keys, combine),
            df.groupBy(*keys).agg(F.sum("total"), F.max("top")),
        )
        assert custom.reduce_by_key(df.filter("total < 0"), keys, combine).isEmpty()
