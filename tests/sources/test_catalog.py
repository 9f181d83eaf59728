from pyspark.sql import functions as F
from pipeworks.session import temporary_settings
from pipeworks.sources.catalog import create_work_database, save_bucketed
from tests.inspecting import get_physical_plan

PAYROLL_SCHEMA = "id string, salary bigint, dept string"


def test_evenly_bucketed_tables_join_without_shuffle(spark, without_broadcast):
    table_names = [f"{create_work_database(spark, 'test')}.numbers" for _ in range(2)]
    for table_name in table_names:
        save_bucketed(spark.range(0, 4000, 1, 3), table_name, "id", 4)
    left_df, right_df = (spark.table(table_name) for table_name in table_names)
    assert len(left_df.inputFiles()) == 4
    assert left_df.join(
        right_df, "id"
    ).count() == 4000 and "Exchange" not in get_physical_plan(
        left_df.join(right_df, "id")
    )


def test_skewed_bucket_is_split_across_files_and_bucketed_scan_can_be_disabled(spark):
    table_name = f"{create_work_database(spark, 'test')}.skewed"
    skewed_df = spark.range(0, 90_000, 1, 9).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "80k"}
    ):
        save_bucketed(skewed_df, table_name, "key", 8)
    bucketed_df = spark.table(table_name)
    assert (
        bucketed_df.filter("key = 0").select("_metadata.file_name").distinct().count()
        > 1
    )
    assert bucketed_df.count() == 90_000 and "Bucketed: true" in get_physical_plan(
        bucketed_df.groupBy("key").count()
    )
    with temporary_settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        assert (
            bucketed_df.count() == 90_000
            and "Bucketed: true"
            not in get_physical_plan(bucketed_df.groupBy("key").count())
        )
