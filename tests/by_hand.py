"""Unoptimized pure-Python reference implementations of the library's Spark logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from io import BytesIO

OPEN_END_DATE = date(9999, 12, 31)


def encode_avro_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def encode_avro_record(values: Iterable[int | str | None]) -> bytes:
    """Encode an Avro record whose fields are all unions with null as the second branch."""

    def encode_field(value) -> bytes:
        if value is None:
            return encode_avro_long(1)
        if isinstance(value, int):
            return encode_avro_long(0) + encode_avro_long(value)
        return (
            encode_avro_long(0) + encode_avro_long(len(value.encode())) + value.encode()
        )

    return b"".join(map(encode_field, values))


def read_avro_person(message: bytes | None) -> tuple | None:
    buffer = BytesIO(message or b"")

    def read_bytes(size: int) -> bytes:
        data = buffer.read(max(size, 0))
        if len(data) != size:
            raise ValueError("cut off")
        return data

    def read_long() -> int:
        zigzag = 0
        for position in range(10):
            byte = read_bytes(1)[0]
            zigzag += byte % 128 * 128**position
            if byte < 128 and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("overlong")

    def read_field(is_string: bool):
        union_index = read_long()
        if union_index not in (0, 1):
            raise ValueError("unknown branch")
        return (
            None
            if union_index
            else read_bytes(read_long()).decode() if is_string else read_long()
        )

    try:
        return tuple(read_field(is_string) for is_string in (False, True, True, True))
    except ValueError:
        return None


def merge_history(
    dimension: list[tuple], delta: Mapping[int, tuple], effective_date: date
) -> list[tuple]:
    """Apply an SCD Type 2 merge.

    Dimension rows are (id, name, city, s_dt, e_dt, is_active); ``delta`` maps an id to (name, city).
    """
    merged = [
        (
            (*row[:4], effective_date, "N")
            if row[5] == "Y" and delta.get(row[0], row[1:3]) != row[1:3]
            else row
        )
        for row in dimension
    ]
    active_keys = {row[0] for row in merged if row[5] == "Y"}
    return merged + [
        (key, *values, effective_date, OPEN_END_DATE, "Y")
        for key, values in delta.items()
        if key not in active_keys
    ]


def replay_history(dimension: list[tuple], changes: list[tuple]) -> list[tuple]:
    """Merge changes into the dimension in date order. Each change is (change_seq, change_date, id, name, city)."""
    for effective_date in sorted({change[1] for change in changes}):
        delta = {
            key: (name, city)
            for _, change_date, key, name, city in sorted(changes)
            if change_date == effective_date and key is not None
        }
        dimension = merge_history(dimension, delta, effective_date)
    return dimension
