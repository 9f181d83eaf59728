"""Integer division without floating-point precision loss, and deterministic random sampling."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to sum a billion 64-bit integers without overflow.
WIDE_INTEGER = "decimal(28,0)"

_MANTISSA_BITS = 53
# Beyond this many standard deviations from the mean, Poisson tail probabilities are below double precision.
_POISSON_TAIL_CUTOFF = 10


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating toward zero. Returns null when the divisor is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_quotient(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive constant, rounding down."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero. Returns null when the divisor is 0."""
    dividend = dividend.cast(WIDE_INTEGER)
    divisor = divisor.cast(WIDE_INTEGER)
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return truncated_quotient(dividend * 2 + rounding_offset, divisor * 2)


def uniform_draw(
    seed: int, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform random number in [``low``, ``high``) for each distinct combination of ``keys``.

    The value is hash-based, so unlike ``rand`` it is deterministic across cluster sizes and task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS) * (high - low) + low


def poisson_draw(uniform: Column, mean: float) -> Column:
    """Convert a uniform draw from [0, 1) to a Poisson-distributed count by inverse transform sampling."""
    if mean < 0:
        raise ValueError("The mean cannot be negative")
    if mean == 0:
        return F.lit(0)
    half_width = _POISSON_TAIL_CUTOFF * (math.sqrt(mean) + 1)
    counts = range(max(math.floor(mean - half_width), 0), math.ceil(mean + half_width))
    probabilities = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    )
    return (
        count_below(list(accumulate(probabilities)), uniform, "double") + counts.start
    )


def count_below(
    sorted_values: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the ``sorted_values`` less than ``value`` using binary search. Returns 0 if ``value`` is null."""
    sorted_array = F.from_json(
        F.lit(json.dumps(list(sorted_values))), f"array<{element_type}>"
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(len(sorted_values).bit_length(), 1)))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
