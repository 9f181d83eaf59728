import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pipeworks.operators import joins
from pipeworks.operators.joins import TimeBand, interval_join, lookup_join, salted_join
from pipeworks.operators.skew import find_hot_keys
from tests.building import at, make_dataframe
from tests.comparing import assert_same_rows
from tests.inspecting import max_partition_fraction, get_physical_plan


@pytest.fixture(scope="module")
def sides(spark):
    """Return left and right join inputs with hot keys on one or both sides, unmatched keys and null keys."""
    left_keys = (
        ["left"] * 500
        + ["right"] * 2
        + ["both"] * 300
        + ["left only"] * 400
        + [None] * 300
        + list("abcd")
    )
    right_keys = (
        ["left"] * 2
        + ["right"] * 500
        + ["both"] * 300
        + ["right only"] * 400
        + [None] * 3
        + list("cdef")
    )
    return make_dataframe(
        spark, "l int, key string", enumerate(left_keys)
    ), make_dataframe(spark, "r int, key string", enumerate(right_keys))


def test_hot_keys_are_found_on_either_side(sides):
    hot_keys = find_hot_keys(["key"], *sides).table.to_pylist()
    assert {row["key"] for row in hot_keys if row["_left_salts"] > 1} == {
        "left",
        "both",
        "left only",
        None,
    }
    assert {row["key"] for row in hot_keys if row["_right_salts"] > 1} == {
        "right",
        "both",
        "right only",
    }


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_builtin_join(sides, without_broadcast, how, null_safe):
    left_df, right_df = sides
    expected_df = left_df.join(
        right_df,
        (
            left_df.key.eqNullSafe(right_df.key)
            if null_safe
            else left_df.key == right_df.key
        ),
        how,
    )
    if "r" in expected_df.columns:
        expected_df = expected_df.select(
            "l", F.coalesce(left_df.key, right_df.key), "r"
        )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, null_safe=null_safe), expected_df
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, without_broadcast):
    facts_df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(60_000).toDF("key")
    assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(lookup_join(facts_df, lookup_df, ["key"], "inner")) < 0.3
    )


def test_lookup_join_broadcasts_only_small_tables(spark):
    facts_df = spark.range(10**9).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, spark.range(10).toDF("key"), ["key"])
    )
    large_join_df = lookup_join(
        facts_df,
        spark.range(10**8).toDF("key"),
        ["key"],
        measure=spark.range(10).toDF("key"),
    )
    assert "Broadcast" not in get_physical_plan(large_join_df)


def test_join_strategy_is_configurable(sides, without_broadcast):
    assert "ShuffledHashJoin" in get_physical_plan(
        salted_join(*sides, ["key"], strategy="shuffle_hash")
    )


def test_hash_join_partition_count_scales_with_build_side(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "HASH_BUILD_BYTES", 200)
    keys_df = spark.range(1000)
    joined_df = salted_join(keys_df, keys_df, ["id"], strategy="shuffle_hash")
    assert (
        "ShuffledHashJoin" in get_physical_plan(joined_df)
        and max_partition_fraction(joined_df) < 0.05
    )


def test_unsupported_join_types_are_rejected(sides):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*sides, ["key"], "full")


@pytest.mark.parametrize(
    ("how", "earliest", "latest"),
    [
        ("inner", 0, 15),
        ("left", 0, 2),
        ("right", -3, 1),
        ("full", 2, 4),
        ("full", 0, 0),
    ],
)
def test_interval_join_matches_builtin_join(
    table, without_broadcast, how, earliest, latest
):
    rng = random.Random(1)

    def generate_events(burst_minutes: range) -> list[tuple]:
        background = [
            (rng.choice(["a", "b", None]), rng.randrange(-90, 90)) for _ in range(60)
        ]
        burst = [("hot", rng.choice(burst_minutes)) for _ in range(400)]
        events = [
            (key, at("00:00", "1970-01-01") + timedelta(minutes=minute))
            for key, minute in background + burst
        ]
        return [(*row, rng.randrange(20)) for row in [*events, ("a", None)]]

    left_df = table(
        "key string, sent timestamp, l int", *generate_events(range(0, 8, 3))
    )
    right_df = table("key string, seen timestamp, r int", *generate_events(range(1, 4)))
    time_band = TimeBand(
        "sent", "seen", timedelta(minutes=latest), timedelta(minutes=earliest)
    )
    baseline_df = left_df.join(
        right_df, (left_df.key == right_df.key) & time_band.condition(), how
    )
    expected_df = baseline_df.select(
        F.coalesce(left_df.key, right_df.key), "sent", "l", "seen", "r"
    )
    assert_same_rows(
        interval_join(left_df, right_df, ["key"], time_band, how), expected_df
    )


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_interval_join_preserves_duplicate_unmatched_rows_across_files(
    spark, table, tmp_path, how
):
    def make_multi_file_input(time_column: str, minute: int):
        rows = [("hot", at(f"10:{minute:02}:{second:02}")) for second in range(50)] * 2
        for _ in range(4):
            table(f"key string, {time_column} timestamp", *rows).coalesce(
                1
            ).write.parquet(f"{tmp_path}/{time_column}", "append")
        return spark.read.parquet(f"{tmp_path}/{time_column}")

    left_df = make_multi_file_input("sent", 50)
    right_df = make_multi_file_input("seen", 4)
    joined_df = interval_join(
        left_df, right_df, ["key"], TimeBand("sent", "seen", timedelta(minutes=15)), how
    )
    assert_same_rows(
        joined_df,
        left_df.join(right_df, F.lit(False), how).select(F.lit("hot"), "sent", "seen"),
    )
