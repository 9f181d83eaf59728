"""Column masking rules. Each rule maps a column to its masked form and preserves nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MaskRule = Callable[[Column], Column]


def unmasked() -> MaskRule:
    """Pass the value through unchanged."""
    return lambda value: value


def hashed(salt: str) -> MaskRule:
    """Replace the value with its salted SHA-256 hash. Exports that use the same salt can still be joined."""
    return lambda value: F.sha2(F.concat(F.lit(salt), value.cast("string")), 256)


def partially_masked(visible_chars: int = 1, mask_char: str = "*") -> MaskRule:
    """Keep the first ``visible_chars`` characters and replace each remaining one with ``mask_char``."""
    return lambda value: F.concat(
        F.substring(value, 1, visible_chars),
        F.repeat(F.lit(mask_char), F.length(value) - visible_chars),
    )


def redacted(placeholder: str = "REDACTED") -> MaskRule:
    """Replace every non-null value with ``placeholder``."""
    return lambda value: F.when(value.isNotNull(), placeholder)
