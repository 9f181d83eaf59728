"""Synthetic text generators and shared test helpers."""

from __future__ import annotations

import string
from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = {
    name: f"own {name}"
    for name in (
        "row",
        "rank",
        "arc",
        "draw",
        "id_hash",
        "data",
        "share",
        "_salt",
        "a.b",
    )
}


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{value}' AS `{name}`" for name, value in CONFLICTING_COLUMNS.items())
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(
        row[name] == value
        for row in rows
        for name, value in CONFLICTING_COLUMNS.items()
    )
