"""Multi-file versions of the generated tables, with duplicates across files and hot keys on both sides of a join."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pipeworks.sources.tables import SCHEMAS
from tests.awkward_tables import action, health, make_host_message, login
from tests.building import make_arrow_table, at

FILES_PER_TABLE = 4

# Tables that allow duplicate rows.
_REPLICATED_TABLES = (
    "account_ops",
    "appliance_readings",
    "case_reports",
    "events",
    "lineitem",
    "phone_events",
)


def write_multi_file_tables(source_dir: Path, output_dir: Path) -> None:
    for name, schema in SCHEMAS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for file_index in range(FILES_PER_TABLE):
            parts = [
                source_table.take(
                    pa.array(
                        range(file_index, source_table.num_rows, FILES_PER_TABLE),
                        pa.int64(),
                    )
                )
            ]
            if name in _REPLICATED_TABLES:
                parts.append(source_table.take([0] * 100 + list(range(50))))
            if skewed_rows := _generate_skewed_rows(file_index).get(name):
                parts.append(
                    make_arrow_table(schema, skewed_rows).cast(source_table.schema)
                )
            pq.write_table(
                pa.concat_tables(parts),
                output_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )


def _generate_skewed_rows(file_index: int) -> dict[str, list[tuple]]:
    """Generate synthetic bursts where both sides of a join share a key and time bucket, but most rows are unmatched."""
    messages = (
        [make_host_message(1, "'hot'", "10-50")] * 60
        + [login(1, "'hot'", "10-20")] * 60
        + [make_host_message(1, "'hot'", "10-10")]
    )
    phone_event_pairs = [
        (action(1, "hot", f"10:50:{n:02}"), health(1, "hot", f"10:20:{n:02}"))
        for n in range(50)
    ]
    return {
        "cloud_messages": [
            (10**6 * (file_index + 1) + i, *row) for i, row in enumerate(messages)
        ],
        "events": [
            (-1, at("10:30"), -1, "view", None, None),
            (-2, at("10:10"), -1, "click", None, None),
        ]
        * 40,
        "phone_events": [row for pair in phone_event_pairs for row in pair],
    }
