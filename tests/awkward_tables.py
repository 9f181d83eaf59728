"""Small versions of the standard tables, with rows that cover the jobs' edge cases.

All people, accounts and malformed messages here are synthetic test data.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from pipeworks.sources.tables import SCHEMAS
from tests.building import make_arrow_table, at

OPEN_END_DATE = date(9999, 12, 31)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def make_trade_message(
    batch: int, time_str: str, amount="10", trade_type="buy", symbol="'id': 'a', "
) -> tuple:
    return (
        batch,
        "key",
        f"{{ {symbol}'amount': {amount}, 'type': '{trade_type}', 'time': '01-03-2024-{time_str}' }}",
    )


def make_host_message(batch: int, host_id: str, time_str: str) -> tuple:
    return (
        batch,
        "hosts",
        f"{{ 'id': {host_id}, 'type': 'vm', 'start_time': '01-03-2024-{time_str}' }}",
    )


def login(batch: int, host_id: str, time_str: str, user: str = "1") -> tuple:
    fields = f"""'id': '{user}', 'user': "o'k", 'login': '01-03-2024-{time_str}', 'host_id': {host_id}"""
    return batch, "logins", f"{{ {fields} }}"


def action(
    batch: int, phone: str | None, time_str: str | None, name: str | None = "open"
) -> tuple:
    return phone, "actions", name, None, time_str and at(time_str), batch


def health(
    batch: int, phone: str | None, time_str: str | None, state: str | None = "ok"
) -> tuple:
    return phone, "health", None, state, time_str and at(time_str), batch


def make_line_item(
    order_key: int,
    supplier_key: int | None,
    price: float | None,
    discount: float | None,
) -> tuple:
    return (
        order_key,
        1,
        supplier_key,
        1,
        1.0,
        price,
        discount,
        0.0,
        "N",
        "O",
        at("00:00", "2024-03-09"),
    )


JSON_LINES = [
    (
        "a.json",
        '{"id": 1, "name": "Ann", "city": "Oslo", "nameextention": {"suname": "Lee"}, "cars": []}',
    ),
    (
        "a.json",
        '{"id": 1, "name": "Ann", "city": "Oslo", "nameextention": null, "extra": [1, {"a": 2}]}',
    ),
    ("a.json", "   "),
    ("a.json", '{"id": null, "name": "", "country": "", "cars": null}'),
    (
        "a.json",
        ' {"id": -9223372036854775808, "name": 12, "city": "q\\"\\\\\\n\\u00e9\\u001f/🌿"} ',
    ),
    ("a.json", '{"id": 9223372036854775807, "name": "' + "n" * 9000 + '"}'),
    ("a.json", '{"ID": 7, "Name": "Cased"}'),
    (
        "A.json",
        '{"id":"2","name":"Bo","cars":[{"name":"x","model":"old"},null,{"model":1.5},{"model":3}]}',
    ),
    ("b.json", '{"id": 2.5, "name": "Cy"}'),
    ("c.json", '{"id": 9223372036854775808, "name": "Di"}'),
    ("d.json", '{"id": 3, "name": "Ed", "cars": [{"model": bare}], "city": "Rome"}'),
    ("e.json", '{"id": 3, "name": "Ed"} trailing'),
    ("f.json", '{"id": 3, "name": "E'),
    ("g.json", '[{"id": 3, "name": "Ed"}]'),
    ("h.json", "null"),
    ("i.json", ""),
    ("j.json", '{"id": 3, "name": "Ed"}}'),
    ("k.json", '{"id": 3, "name": "Ed"}{"id": 4, "name": "Flo"}'),
    ("l.json", '{"id": 2, "name": "Bo"}'),
    ("l.json", '{"id": 4, "name": "Back", "city": "Again"}'),
]
CSV_LINES = [
    "1,Ann,Oslo,Norway",
    " +007 , Bo ,,",
    '2,"Lee, Cy","say ""hi""","",extra',
    "3,back\\slash",
    "4",
    "",
    ",,,",
    "id,name,city,country",
    "9223372036854775808,Big",
    "1.0,Point",
    "\t5,Tab",
    '#6,"two\nlines",🌿',
]
PAY_FILES = [
    "[{ 'name': 'Ann',\n 'age': 30,\n 'salary': '0100' },\n{ 'name': \"O'Neil\", 'age': '31' },\n{ 'salary': null }]\n",
    "[{ 'name': 'Ann', 'age': 30, 'salary': 12345678901234567890 }, { 'name': 'Ann', 'age': 30, 'salary': 5 }]",
    "{ 'name': 'Alone' }",
    "[]\n",
    " \n",
    "[{ 'name': 'Cut', 'age': 30 },\n{ 'name': 'Of",
    "[{ 'name': 'Bare', 'salary': none }]",
    "[{ 'name': 'Closed' }],\n{ 'name': 'Early' }]",
]

ROWS = {
    "account_ops": [
        (1, "a", 1, "credit", 1, at("12:00", "2024-03-02"), date(2024, 2, 1)),
        (1, "a", 1, "credit", 1, at("12:00", "2024-03-02"), date(2024, 2, 1)),
        (9, "a", 1, "credit", -2, None, date(2024, 2, 15)),
        (
            3,
            "a",
            2,
            "credit",
            None,
            at("23:59:59.999999", "2024-03-03"),
            date(2024, 2, 16),
        ),
        (4, "a", 3, "credit", 2**61, at("06:59:59", "2024-03-10"), date(2024, 2, 29)),
        (15, "a", 4, "debit", 5, at("07:00", "2024-03-10"), date(2024, 2, 29)),
        (15, "a", 4, "debit", 5, at("07:00", "2024-03-10"), date(2024, 2, 29)),
        (16, "a", None, "Debit", 7, at("07:00", "2024-03-10"), date(2024, 3, 1)),
        (7, "b\r\n|", 99, "debit", -3, at("23:59:59", "2024-03-03"), date(2024, 3, 1)),
        (17, "", 5, "debit", 0, at("00:00", "2024-03-04"), date(2024, 3, 1)),
        (18, "🌿", 2, "debit", 4, None, date(2024, 3, 2)),
        (19, "～", 2, None, None, at("23:59:58.5", "1969-12-31"), date(2024, 3, 2)),
        (20, None, 1, "debit", 9, at("01:00", "2024-03-16"), date(2024, 3, 2)),
        (21, " n ", 1, "credit", None, None, date(2024, 3, 2)),
        (22, "v", 1, "view", 0, at("01:00"), date(2024, 3, 2)),
    ],
    "addresses": add_row_numbers(
        [
            ("Sam", 40, None, "North", None),
            ("Sam", 40, "", None, ' "Far", away\r\n'),
            ("Sam", 40, "Oslo", "", ""),
            ("Sam", None, "Oslo", None, None),
            ("Sam", None, "🌿", None, None),
            ("Sam", None, "～", "", None),
            ("sam ", 40, "a|b", "\\", "#"),
            (None, None, None, None, None),
            (None, None, "Rome", None, None),
            ("Nowhere", 1, None, None, None),
        ]
    ),
    "appliance_readings": [
        ("oven", "2024-02-29", 10),
        ("oven", "2024-02-29", 10),
        ("oven", "2024-02-28", 0),
        ("oven", "2023-02-29", 30),
        ("oven", "2024-2-1", 31),
        ("oven", " 2024-02-01", -1),
        ("oven", "2024-02-01\n", None),
        ("oven", "2024-03-03", None),
        ("oven", "2024-03-02", INT_MAX),
        ("oven", "2024-03-02", INT_MIN),
        (None, "1969-12-31", -3),
        (None, "1969-12-30", -4),
        ("Oven", None, None),
        ("idle", "2024-01-01", None),
    ],
    "case_reports": [
        (
            "1",
            "02/29/2024 00:00:00",
            "x",
            "A",
            "02/30/2024 00:00:00",
            " +2 ",
            "1,204",
            "n/a",
        ),
        (
            "9223372036854775808",
            "02/29/2024 23:59:59",
            "",
            "B",
            "2/3/2024 00:00:00",
            "2",
            "2147483648",
            "-2147483648",
        ),
        ("3", "03/06/2024 23:59:59", None, "C", "03/06/2024 24:00:00", "2", "1.0", ""),
        ("4", "03/01/2024 12:00:00", None, "A ", "03/06/2024", "2", "\t1", "- 1"),
        (
            "5",
            "03/01/2024 12:00:00",
            None,
            "D",
            "03/06/2024 00:00:60",
            "-11",
            "٣",
            "007",
        ),
        ("6", "03/01/2024 12:00:00", None, None, None, "0", None, None),
        ("7", "01/01/2020 12:00:00", None, "A", None, "n/a", None, None),
        ("8", "12/31/1969 12:00:00", None, "A", None, "5", None, None),
        (
            "sno",
            "report_date",
            "city",
            "country",
            "last_update",
            "confirmed",
            "deaths",
            "recovered",
        ),
        (None,) * 8,
    ],
    "cloud_messages": add_row_numbers(
        [
            make_host_message(1, "'1'", "10-00"),
            make_host_message(1, "'quiet'", "10-00"),
            make_host_message(1, "null", "23-00"),
            login(2, "1", "10-00"),
            login(2, "'1'", "10-15", user="01"),
            login(2, "'1'", "10-16"),
            login(2, "'1'", "09-00"),
            make_host_message(2, "'1'", "10-00"),
            make_host_message(2, "'2'", "11-00"),
            login(2, "'9'", "12-00", user="2"),
            login(2, "null", "23-00", user="3"),
            login(5, "'2'", "10-30"),
            login(5, "'2'", "10-31"),
            make_host_message(5, "'late'", "10-30"),
            make_host_message(5, "'closed'", "12-14"),
            make_host_message(5, "'still open'", "12-15"),
            make_host_message(5, "'3'", "13-00"),
            login(5, "'3'", "13-05"),
            (5, "logins", None),
            (5, "hosts", "{ 'id': '4', 'start_time': '31-02-2024-10-00' }"),
        ]
    ),
    "customer": [
        (1, "One", 1, 0.0, "x"),
        (2, None, None, None, None),
        (3, "Idle", 1, 0.0, "x"),
    ],
    "documents": [
        (doc_id, text, "en", "test", 0)
        for doc_id, text in enumerate(
            ["a b  a\n\nA\tb\r\n", " 🌿 ～ é é ", "", None, "a b", "a b"]
        )
    ],
    "events": [
        (1, at("10:00"), 1, "view", None, None),
        (1, at("10:00"), 1, "view", None, None),
        (2, at("10:00"), 1, "click", None, None),
        (3, at("11:00"), 1, "click", None, None),
        (4, at("11:00:00.000001"), 1, "click", None, None),
        (5, at("09:59:59.999999"), 1, "click", None, None),
        (6, at("11:59"), 2, "view", None, None),
        (7, at("12:30"), 2, "click", None, None),
        (8, at("10:30"), None, "click", None, None),
        (9, None, 1, "click", None, None),
        (10, at("10:30"), 1, "Click", None, None),
    ],
    "lineitem": [
        make_line_item(1, 1, 100.0, 0.25),
        make_line_item(1, 1, 100.0, 0.25),
        make_line_item(2, 1, None, 0.0),
        make_line_item(3, 2, 10.0, None),
        make_line_item(3, None, 10.0, 0.0),
        make_line_item(99, 1, 10.0, 0.0),
    ],
    "nation": [(1, "ONE", 0)],
    "orders": [
        (1, 1, "O", 1.5, at("23:30"), "1-URGENT"),
        (2, 1, "F", None, at("00:00", "2023-01-01"), None),
        (3, 2, "O", 2.0, None, "1-URGENT"),
        (4, None, None, 2.0, at("00:00"), "2-HIGH"),
    ],
    "person_avro": add_row_numbers(
        [
            ("k", None if message is None else bytes.fromhex(message))
            for message in [
                "02020202",
                "0001 0006416e6e 0000 02 ffff",
                "00ffffffffffffffffff01 02 02 0008f09f8cbf",
                "00feffffffffffffffff01 02 02 008001" + "61" * 64,
                "00ffffffffffffffffffff01 02 02 02",
                "00ffffffffffffffffff02 02 02 02",
                "020202",
                "020202 00",
                "020202 000461",
                "020202 0001",
                "020202 00feffffff0f61",
                "020202 0002ff",
                "020202 0006eda080",
                "04020202",
                "0080",
                "",
                None,
            ]
        ]
    ),
    "person_changes": add_row_numbers(
        [
            (date(2024, 2, 28), 1, "Ann", "Oslo"),
            (date(2024, 2, 29), 1, "ann", "Oslo"),
            (date(2024, 3, 1), 1, "Ann", "Oslo"),
            (date(2024, 2, 28), 2, "eleven char", None),
            (date(2024, 2, 28), 2, "Bo", None),
            (date(2024, 3, 1), 3, "🌿" * 10, ""),
            (date(2024, 2, 28), 3, None, None),
            (date(2024, 2, 29), 4, "Gone", "Rome"),
            (date(2024, 2, 29), 4, "Gone", "Rome"),
            (date(2024, 2, 29), 7, "ten spaces ", "X"),
            (date(2024, 3, 1), 7, "ten spaces ", "X"),
            (date(2024, 2, 29), None, None, None),
            (date(2024, 3, 1), None, "Nobody", None),
            (date(2024, 3, 1), 8, None, None),
            (date(2024, 3, 1), 9, "", None),
        ]
    ),
    "person_dim": [
        (1, "Ann", "Rome", date(2020, 1, 1), date(2021, 1, 1), "N"),
        (1, "Ann", "Oslo", date(2021, 1, 1), OPEN_END_DATE, "Y"),
        (2, "Bo", None, date(2020, 1, 1), OPEN_END_DATE, "Y"),
        (2, "Bo", "", date(2022, 1, 1), OPEN_END_DATE, "Y"),
        (3, None, None, date(2020, 1, 1), date(2030, 1, 1), "Y"),
        (4, "Gone", "Rome", date(2020, 1, 1), date(2021, 1, 1), "N"),
        (5, "Same", "Oslo", date(2020, 1, 1), OPEN_END_DATE, "Y"),
        (8, "Odd", "Flag", date(2020, 1, 1), OPEN_END_DATE, "y"),
    ],
    "person_records": add_row_numbers(
        [(file_name, "json", line) for file_name, line in JSON_LINES]
        + [("people.csv", "csv", line) for line in CSV_LINES]
        + [
            (f"pay-{index}.json", "json_array", text)
            for index, text in enumerate(PAY_FILES)
        ]
    ),
    "phone_events": [
        action(1, "p", "10:00"),
        action(1, "p", "10:00"),
        action(1, "p", "10:10", "Open"),
        action(1, "p", "10:30", None),
        action(1, None, "12:00"),
        action(1, "p", None),
        action(2, "q", "06:00"),
        action(2, "q", "06:00:01", "close"),
        action(2, None, "12:00", "close"),
        action(2, "p", "10:20", "open "),
        health(2, "p", "10:15"),
        health(2, "p", "10:00", None),
        health(2, None, "23:00"),
        health(2, "r", None, None),
        health(3, "q", "09:15"),
        health(3, "q", "09:15:01"),
        action(4, "r", None),
        health(4, "s", "13:00"),
        action(7, "s", "11:00"),
        action(7, "s", "11:00:01"),
        action(7, "p", "10:40:01"),
    ],
    "staff": [
        (
            "1",
            "Sam",
            40,
            5101,
            "r&d/labs",
            "Oslo",
            "NO",
            "2023-08-31",
            date(2021, 12, 31),
            at("10:10"),
        ),
        (
            "2",
            "Sam",
            None,
            9000,
            "r&d/labs",
            None,
            "NO",
            "2023-02-29",
            date(2022, 1, 1),
            at("23:00"),
        ),
        ("3", ' k "|"\r\nß ', 0, 5101, "", "", None, "2024-12-30", None, None),
        ("10", "🌿" * 60, 2, -5, None, "Oslo", "", "1999-1-1", None, None),
        (
            "01",
            None,
            None,
            None,
            "R&D [a]*%20=é",
            None,
            None,
            None,
            date(2023, 1, 1),
            None,
        ),
        ("5", "", 2, 5, "007", "Rome", "IT", "", date(2020, 1, 1), None),
        (
            "6",
            "Beth  Ann",
            31,
            5101,
            "flat",
            "Rome",
            "IT",
            "unknown",
            date(2020, 1, 1),
            None,
        ),
        (
            "7",
            "Sam",
            -2,
            5101,
            "flat",
            "Oslo",
            "NO",
            "2000-02-29",
            date(2020, 1, 1),
            None,
        ),
    ],
    "supplier": [(1, "One", 1, 0.0), (2, "Two", None, 0.0)],
    "trade_messages": add_row_numbers(
        [
            make_trade_message(1, "10-00"),
            make_trade_message(1, "10-04", str(INT_MIN), "sell"),
            make_trade_message(1, "10-10", "'5'"),
            make_trade_message(1, "10-30", "3", "SELL", symbol=""),
            make_trade_message(1, "24-00"),
            make_trade_message(2, "10-14"),
            make_trade_message(2, "10-15", "2147483648"),
            make_trade_message(2, "09-45", "99"),
            make_trade_message(2, "09-50", "98", symbol="'id': 12, "),
            make_trade_message(2, "10-30", "0"),
            (3, None, None),
            (3, "key", "{ 'id': unset, 'amount': 1, 'time': '01-03-2024-23-00' }"),
            make_trade_message(6, "10-16", "1.5"),
            make_trade_message(6, "10-35", "3"),
            make_trade_message(6, "10-50", "3"),
            (6, "key", ""),
        ]
    ),
}


def write_edge_case_tables(output_dir: Path) -> None:
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, ROWS[table_name]),
            output_dir / f"{table_name}.parquet",
        )
