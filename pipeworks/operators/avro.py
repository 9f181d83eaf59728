"""Encode and decode flat Avro records using built-in Spark expressions.

Requires neither the ``spark-avro`` package nor Python workers. Supports the Avro binary encoding for records with
``int``, ``long``, ``string`` and ``bytes`` fields, each optionally in a union with ``null``.

Each field gets its own ``select_evaluated_once`` call. Otherwise Spark generates a method too large for the JVM to
compile.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.operators.decoding import select_evaluated_once

SchemaFile = str | Path | Traversable

SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string", "bytes": "binary"}

# A varint stores seven bits per byte, least significant first. Every byte but the last has the continuation bit set.
_HEX_VARINT_PATTERN = "^(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"
# Varints (up to ten bytes) are processed in five-byte words that fit a 64-bit integer. Lengths and ints need one word.
_WORD_BYTES = 5

_UNREAD = "_unread"
_PRESENT = "_present"
_DIGITS = "_digits"
_ZIGZAG = "_zigzag"
_WIDTH = "_width"


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str
    null_branch: int | None = None

    @property
    def value_branch(self) -> int:
        return 1 - self.null_branch

    @property
    def is_number(self) -> bool:
        return self.type in ("int", "long")

    @property
    def words(self) -> int:
        return 2 if self.type == "long" else 1


def load_schema(schema_file: SchemaFile) -> list[AvroField]:
    """Load the record's field definitions from an ``.avsc`` file."""
    text = (
        Path(schema_file) if isinstance(schema_file, str) else schema_file
    ).read_text(encoding="utf-8")
    return [
        _parse_field(entry["name"], entry["type"])
        for entry in json.loads(text)["fields"]
    ]


def encode_avro(
    df: DataFrame, message_col: str, fields: Sequence[AvroField]
) -> DataFrame:
    """Serialize the columns named in ``fields`` into the binary Avro column ``message_col``."""
    encoded = df.withColumn(message_col, F.lit(b""))
    other_cols = encoded.drop(message_col).columns
    for field in fields:
        value = F.col(field.name).cast(SPARK_TYPES[field.type])
        number = (value if field.is_number else F.octet_length(value)).cast("bigint")
        prepared = encoded.withColumn(
            _ZIGZAG, F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))
        )
        encoded = select_evaluated_once(
            prepared,
            *other_cols,
            **{message_col: F.concat(message_col, _encode_field(field, value))},
        )
    return encoded


def decode_avro(
    df: DataFrame,
    message_col: str,
    fields: Sequence[AvroField],
    flag_col: str = "decoded",
) -> DataFrame:
    """Replace ``message_col`` with its decoded fields and ``flag_col``. Malformed messages get false and null fields.

    Each step consumes bytes from the start of a buffer column and sets the buffer to null if they cannot be read.
    """
    decoded = df.withColumnRenamed(message_col, _UNREAD)
    for field in fields:
        with_field = _read_value(_read_union_branch(decoded, field), field)
        decoded = select_evaluated_once(with_field, *decoded.columns, field.name)
    is_valid = F.isnotnull(_UNREAD)
    values = (F.when(is_valid, F.col(field.name)).alias(field.name) for field in fields)
    return decoded.select(
        *df.drop(message_col).columns, is_valid.alias(flag_col), *values
    )


def _parse_field(name: str, avro_type) -> AvroField:
    null_branch = None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        null_branch = avro_type.index("null")
        avro_type = avro_type[1 - null_branch]
    if not isinstance(avro_type, str) or avro_type not in SPARK_TYPES:
        raise ValueError(
            f"Field {name!r} has the unsupported type {avro_type!r}; use the spark-avro package for it"
        )
    return AvroField(name, avro_type, null_branch)


def _encode_field(field: AvroField, value: Column) -> Column:
    payload = _encode_varint(field.words)
    if not field.is_number:
        payload = F.concat(payload, value.cast("binary"))
    if field.null_branch is None:
        return F.when(
            value.isNull(), F.raise_error(f"Avro field {field.name} must not be null")
        ).otherwise(payload)
    null_tag, value_tag = (
        F.lit(bytes([2 * branch])) for branch in (field.null_branch, field.value_branch)
    )
    return F.when(value.isNull(), null_tag).otherwise(F.concat(value_tag, payload))


def _encode_varint(num_words: int) -> Column:
    zigzag = F.col(_ZIGZAG)
    byte_lookup = F.lit(bytes(range(256)))

    def encode_byte(index: int) -> Column:
        shifted = F.shiftrightunsigned(zigzag, 7 * index)
        value = F.when(shifted.between(0, 127), shifted).otherwise(
            shifted.bitwiseAND(127).bitwiseOR(128)
        )
        return F.substr(
            byte_lookup, value + 1, (shifted != 0).cast("int") if index else F.lit(1)
        )

    return F.when(zigzag.between(0, 127), encode_byte(0)).otherwise(
        F.concat(*map(encode_byte, range(num_words * _WORD_BYTES)))
    )


def _read_union_branch(df: DataFrame, field: AvroField) -> DataFrame:
    if field.null_branch is None:
        return df.withColumn(_PRESENT, F.lit(True))
    branch = F.substring(_UNREAD, 1, 1)
    is_null, is_present = (
        branch == bytes([2 * index])
        for index in (field.null_branch, field.value_branch)
    )
    return df.withColumns(
        {
            _PRESENT: is_present,
            _UNREAD: F.when(is_present | is_null, _skip_bytes(F.lit(1))),
        }
    )


def _read_value(df: DataFrame, field: AvroField) -> DataFrame:
    df = _peek_varint(df, field.words)
    number = F.shiftrightunsigned(_ZIGZAG, 1).bitwiseXOR(-F.col(_ZIGZAG).bitwiseAND(1))
    width, is_present = F.col(_WIDTH), F.col(_PRESENT)
    if field.is_number:
        value = number.try_cast(SPARK_TYPES[field.type])
        bytes_read = width
    else:
        size = F.when(number.between(0, F.length(_UNREAD) - width), number).cast("int")
        value = F.col(_UNREAD).substr(width + 1, size)
        bytes_read = width + F.octet_length(field.name)
        if field.type == "string":
            value = F.try_validate_utf8(value.cast("string"))
    remaining = F.when(~is_present, F.col(_UNREAD)).when(
        F.isnotnull(field.name), _skip_bytes(bytes_read)
    )
    return df.withColumn(field.name, F.when(is_present, value)).withColumn(
        _UNREAD, remaining
    )


def _peek_varint(df: DataFrame, num_words: int) -> DataFrame:
    """Add the next varint's zigzag value (null if truncated or too long) and byte width, without consuming it."""
    first_byte = F.substring(_UNREAD, 1, 1)
    is_one_byte = first_byte.between(b"\x00", b"\x7f")
    hex_digits = F.regexp_extract(
        F.hex(F.substring(_UNREAD, 1, num_words * _WORD_BYTES)), _HEX_VARINT_PATTERN, 0
    )
    df = df.withColumn(_DIGITS, F.when(~is_one_byte, hex_digits))

    bit_groups, digits_per_word = [], 2 * _WORD_BYTES
    for word in range(num_words):
        padded = F.rpad(
            F.substring(_DIGITS, word * digits_per_word + 1, digits_per_word),
            digits_per_word,
            "0",
        )
        df = df.withColumn(f"_word_{word}", F.conv(padded, 16, 10).cast("bigint"))
        for index in range(_WORD_BYTES):
            seven_bits = F.shiftright(
                f"_word_{word}", 8 * (_WORD_BYTES - 1 - index)
            ).bitwiseAND(127)
            bit_groups.append(F.shiftleft(seven_bits, 7 * len(bit_groups)))
    multibyte_value = F.when(
        F.col(_DIGITS) != "",
        reduce(lambda acc, group: acc.bitwiseOR(group), bit_groups),
    )
    return df.withColumns(
        {
            _ZIGZAG: F.when(is_one_byte, F.ascii(first_byte.cast("string"))).otherwise(
                multibyte_value
            ),
            _WIDTH: F.coalesce(F.shiftright(F.octet_length(_DIGITS), 1), F.lit(1)),
        }
    )


def _skip_bytes(num_bytes: Column) -> Column:
    return F.substr(_UNREAD, num_bytes + 1)
