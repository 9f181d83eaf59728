"""Strict parsing of raw strings into typed values. Malformed input becomes null."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pipeworks.functions.times import SECONDS_PER_DAY

ISO_DATE = "yyyy-MM-dd"

# Sentinel keys for the JSON object that wraps the input. They are random so that the input cannot close the wrapper.
JSON_START, JSON_END = (f"_{uuid.uuid4().hex[:16]}" for _ in range(2))

# Regex for each supported fixed-width field of a datetime pattern.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_FIELD_SECONDS = {"HH": 3_600, "mm": 60, "ss": 1}


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Returns null if it overflows ``data_type``."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text).try_cast(data_type)


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a valid UTC timestamp that exactly matches ``pattern``. Supports yyyy, MM, dd, HH, mm and ss."""
    seconds = F.unix_date(_extract_date(text, pattern)).cast("bigint") * SECONDS_PER_DAY
    for field, seconds_per_unit in _FIELD_SECONDS.items():
        if field in pattern:
            seconds += (
                _extract_field(text, pattern, field).try_cast("int") * seconds_per_unit
            )
    return F.when(_matches_format(text, pattern), F.timestamp_seconds(seconds))


def parse_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches ``pattern``."""
    return F.when(_matches_format(text, pattern), _extract_date(text, pattern))


def is_json(text: Column, opening: str = "{") -> Column:
    """Check whether ``text`` is exactly one JSON object (or array, for ``[``), allowing single or double quotes.

    ``from_json`` cannot validate this: it ignores trailing text and keeps fields parsed before a nested syntax error.
    Wrapping the text in an object and listing its keys forces Spark's JSON parser to scan the entire input.
    """
    keys = F.json_object_keys(
        F.concat(F.lit(f'{{"{JSON_START}":'), text, F.lit(f',"{JSON_END}":0}}'))
    )
    is_single_value = keys == F.lit([JSON_START, JSON_END])
    return F.coalesce(
        text.rlike(rf"^\s*{re.escape(opening)}") & is_single_value, F.lit(False)
    )


def _extract_date(text: Column, pattern: str) -> Column:
    if pattern != ISO_DATE:
        text = F.concat_ws(
            "-",
            *(_extract_field(text, pattern, field) for field in ISO_DATE.split("-")),
        )
    return text.try_cast("date")


def _extract_field(text: Column, pattern: str, field: str) -> Column:
    return F.substring(text, pattern.index(field) + 1, len(field))


def _matches_format(text: Column, pattern: str) -> Column:
    def token_to_regex(token: re.Match) -> str:
        if not token[0].isalpha():
            return re.escape(token[0])
        if token[0] not in _FIELD_PATTERNS:
            raise ValueError(f"Unsupported field {token[0]!r} in pattern {pattern!r}")
        return _FIELD_PATTERNS[token[0]]

    regex = re.sub(r"([A-Za-z])\1*|.", token_to_regex, pattern)
    return text.rlike(rf"^{regex}\z")
