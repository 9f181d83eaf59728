"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def split_on_chars(text: Column, *separators: str) -> Column:
    """Split the text on any of the single-character ``separators``, keeping empty parts."""
    # Splitting on a single literal character is much faster than on a regex character class.
    first, *others = separators
    for other in others:
        text = F.replace(text, F.lit(other), F.lit(first))
    return F.split(text, first if first.isalnum() else f"\\{first}")


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split the text and return the part at zero-based ``index``, or null if it is out of range."""
    return F.get(split_on_chars(text, separator), index)


def to_delimited_line(values: Iterable[Column], separator: str) -> Column:
    """Join values into one line without quoting. Nulls become empty strings and line breaks become spaces."""
    return F.translate(
        F.concat_ws(separator, *map(_to_string_or_empty, values)), "\r\n", "  "
    )


def to_csv_line(values: Iterable[Column]) -> Column:
    """Join values with commas, quoting only those that contain a comma, a double quote or a line break."""

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return F.concat_ws(
        ",", *(quote_if_needed(_to_string_or_empty(value)) for value in values)
    )


def _to_string_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))
