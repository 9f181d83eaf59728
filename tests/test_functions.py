import csv
import hashlib
import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipeworks.functions import masking, numbers, parsing, text, times
from tests.building import at, make_dataframe
from tests.comparing import to_tuples

LONG_STRATEGY = st.integers(-(2**63) + 1, 2**63 - 1) | st.integers(-9, 9)


@pytest.fixture
def evaluate(table):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def apply_to_values(column_fn, data_type: str, values: list) -> list:
        df = table(f"value {data_type}", *((value,) for value in values))
        return [row[0] for row in to_tuples(df.select(column_fn(F.col("value"))))]

    return apply_to_values


def test_parse_integer_accepts_only_digits_with_optional_sign(evaluate):
    valid = {" +12 ": 12, "-007": -7, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "1.0", "1e3", "\t1", "1\n", "", None]
    parsed = evaluate(
        lambda col: parsing.parse_integer(col, "int"), "string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *(None for _ in invalid)]


def test_parse_timestamp_requires_valid_value_in_exact_format(evaluate):
    invalid = [
        "30-02-2024-10-00",
        "1-03-2024-10-00",
        "01-03-2024-24-00",
        "01-03-2024-10-00 ",
        "01-03-0000-10-00",
        None,
    ]
    values = ["29-02-2024-23-59", *invalid]
    parsed = evaluate(
        lambda col: parsing.parse_timestamp(col, "dd-MM-yyyy-HH-mm"), "string", values
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59), *(None for _ in invalid)]


def test_parse_date_enforces_pattern(evaluate):
    values = ["31.12.1969", "31x12x1969", "1969-12-31"]
    parsed = evaluate(
        lambda col: parsing.parse_date(col, "dd.MM.yyyy"), "string", values
    )
    assert parsed == [date(1969, 12, 31), None, None]
    with pytest.raises(ValueError, match="MMM"):
        parsing.parse_date(F.col("value"), "dd MMM yyyy")


def test_is_json_validates_entire_string(evaluate):
    valid = ['{"a": [1]}', " {'a': 1} "]
    invalid = ['{"a": 1} x', '{"a": [b]}', '{"a": 1}, 2', "[1]", "", None]
    assert evaluate(parsing.is_json, "string", valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_time_functions_round_down_before_epoch(evaluate):
    timestamps = [at("23:59:59.5", "1969-12-31")]
    assert evaluate(times.epoch_seconds, "timestamp", timestamps) == [-1]
    assert evaluate(times.utc_date, "timestamp", timestamps) == [date(1969, 12, 31)]
    assert evaluate(
        lambda col: times.floor_time(col, 3600), "timestamp", timestamps
    ) == [at("23:00", "1969-12-31")]
    dates = [date(1969, 12, 31), date(1970, 1, 1)]
    assert evaluate(times.week_start, "date", dates) == [
        date(1969, 12, 25),
        date(1970, 1, 1),
    ]


def test_to_local_timestamp_handles_daylight_saving(evaluate):
    utc_times = [at("06:59:59", "2024-03-10"), at("07:00", "2024-03-10")]
    local_times = evaluate(
        lambda col: times.to_local_timestamp(col, "America/New_York"),
        "timestamp",
        utc_times,
    )
    assert local_times == [at("01:59:59", "2024-03-10"), at("03:00", "2024-03-10")]


@settings(max_examples=8, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(LONG_STRATEGY, LONG_STRATEGY), min_size=20, max_size=60)
)
def test_quotients_are_exact(spark, pairs):
    def compute_expected(dividend: int, divisor: int) -> tuple:
        if divisor == 0:
            return None, None
        quotient = Fraction(dividend, divisor)
        return math.trunc(
            quotient + Fraction(1 if quotient > 0 else -1, 2)
        ), math.trunc(quotient)

    a, b = F.col("a"), F.col("b")
    df = make_dataframe(spark, "a bigint, b bigint", pairs)
    quotients_df = df.select(
        numbers.rounded_quotient(a, b), numbers.truncated_quotient(a, b)
    )
    assert to_tuples(quotients_df) == [compute_expected(*pair) for pair in pairs]


def test_uniform_and_poisson_samples_match_expected_distributions(spark):
    uniform_df = spark.range(200_000).withColumns(
        {
            "u": numbers.uniform_draw(7, "id"),
            "v": numbers.uniform_draw(7, "id", low=5, high=9),
        }
    )
    samples_df = uniform_df.withColumn("k", numbers.poisson_draw(F.col("u"), 2.5))
    mean_u, min_v, max_v, *moments = samples_df.agg(
        F.avg("u"), F.min("v"), F.max("v"), F.avg("k"), F.variance("k")
    ).first()
    assert mean_u == pytest.approx(0.5, abs=0.005) and 5 <= min_v < max_v < 9
    assert moments == pytest.approx([2.5, 2.5], abs=0.05)


@pytest.mark.parametrize("mean", [0, 101, 5000])
def test_poisson_draw_supports_zero_and_large_means(spark, mean):
    samples_df = spark.range(50_000).select(
        numbers.poisson_draw(numbers.uniform_draw(7, "id"), mean).alias("k")
    )
    sample_mean, sample_variance = samples_df.agg(F.avg("k"), F.variance("k")).first()
    assert sample_mean == pytest.approx(
        mean, rel=0.002
    ) and sample_variance == pytest.approx(mean, rel=0.03)


def test_split_functions_treat_delimiters_as_literals(evaluate):
    assert evaluate(
        lambda col: text.split_on_chars(col, "]", "^", "\\"), "string", ["a]^b\\"]
    ) == [["a", "", "b", ""]]
    assert evaluate(
        lambda col: text.split_part(col, ".", 1), "string", ["a.b.c", "a.", "abc"]
    ) == ["b", "", None]


def test_to_csv_line_round_trips(evaluate):
    values = ["plain", "a,b", 'say "hi"', "two\nlines", " spaced ", "back\\slash"]
    lines = evaluate(
        lambda col: text.to_csv_line([col, F.lit(None), F.lit(1)]), "string", values
    )
    assert list(csv.reader(lines)) == [[value, "", "1"] for value in values]
    assert lines[0] == "plain,,1"


def test_masking_preserves_nulls(evaluate):
    values = ["🌿 b", "", None]
    assert evaluate(masking.partially_masked(), "string", values) == ["🌿**", "", None]
    assert evaluate(masking.redacted("x"), "string", values) == ["x", "x", None]
    assert evaluate(masking.hashed("salt"), "bigint", [12, None]) == [
        hashlib.sha256(b"salt12").hexdigest(),
        None,
    ]
