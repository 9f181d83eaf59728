import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pipeworks.operators.avro import AvroField, decode_avro, encode_avro, load_schema
from pipeworks.operators.decoding import (
    MAX_INFERRED_FIELDS,
    decode_csv,
    decode_json,
    decode_json_arrays,
    infer_element_schema,
)
from pipeworks.plans.people.files import load_pay_files
from pipeworks.plans.people.records import PERSON_AVRO_SCHEMA
from tests import by_hand
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, to_tuples
from tests.inspecting import get_physical_plan

TEXT_STRATEGY = st.none() | st.text(max_size=80)
PERSON_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    TEXT_STRATEGY,
)


def test_json_type_mismatch_nulls_one_field_and_syntax_error_nulls_all(table):
    # The malformed lines are synthetic test data.
    cases = {
        "{'id': 1, 'name': 'a'}": (1, "a", False),
        "{}": (None, None, False),
        '{"id": "1", "name": "a"}': (None, "a", True),
        '{"id": 1, "name": "a"} x': (None, None, True),
        '{"id": 1, "name": "a"}, "id": 2': (None, None, True),
        '{"id": 1, "name": {"a": b}}': (None, None, True),
        '{"id": 1, "name": "a"},{"id": 2}]}': (None, None, True),
        '{"id": 1, "name": "a"},null]} junk': (None, None, True),
        '{"id": 1, "name": "a"},"_end":0}': (None, None, True),
        '{"id": 1, "name": "a"},{}],"more":[0': (None, None, True),
        '{"id": 1, "name": "a"},{}': (None, None, True),
        "null": (None, None, True),
        None: (None, None, True),
    }
    decoded_df = decode_json(
        table("raw string", *((raw,) for raw in cases)),
        "raw",
        "id int, name string",
        "malformed",
    )
    assert_same_rows(decoded_df, [(raw, *fields) for raw, fields in cases.items()])


def test_filtering_on_decoded_fields_does_not_reparse_json(spark):
    lines_df = spark.range(5).selectExpr("cast(id AS string) AS raw")
    assert (
        get_physical_plan(
            decode_json(lines_df, "raw", "a int, b int").filter("a > 1 AND b > 1")
        ).count("from_json")
        == 1
    )


def test_csv_quote_handling_can_be_disabled(table):
    lines_df = table("raw string", (' 7 ,"a,b",',))
    schema = "id int, name string, city string, country string"
    assert to_tuples(decode_csv(lines_df, "raw", schema).drop("raw")) == [
        (7, "a,b", None, None)
    ]
    assert to_tuples(decode_csv(lines_df, "raw", schema, quoted=False).drop("raw")) == [
        (7, '"a', 'b"', "")
    ]


def test_csv_allows_any_number_of_extra_fields(table):
    lines_df = table(
        "raw string", ('1,"a,""b""",' + "x," * 30_000,), ('2,"' + '""' * 30_000 + '"',)
    )
    assert to_tuples(
        decode_csv(lines_df, "raw", "id int, name string").drop("raw")
    ) == [(1, 'a,"b"'), (2, '"' * 30_000)]


def test_pay_files_load_completely_regardless_of_schema_sample(table):
    wide_json = (
        "[{'age': 0, "
        + ", ".join(f"'field{i}': 1" for i in range(MAX_INFERRED_FIELDS + 1))
        + "}]"
    )
    texts = ["[{'age': '31'}]", wide_json, *["[{'age': 30, 'rate': 2}]"] * 100]
    files_df = table(
        "file_name string, raw_text string", *(("file", text) for text in texts)
    )
    for sampling_ratio in (0.2, 1):
        loaded_df = load_pay_files(files_df, share=sampling_ratio, more_fields=["rate"])
        assert_same_rows(
            loaded_df.select("age", "rate").distinct(),
            [("31", None), ("0", None), ("30", 2)],
        )


def test_mixed_types_are_inferred_as_string(table):
    documents_df = table(
        "raw string",
        ("[{'n': 1, 'mixed': 1, 'x': 0.5, 'b': true}]",),
        ("[{'n': null, 'mixed': '01'}]",),
    )
    schema = infer_element_schema(documents_df, "raw")
    assert schema.simpleString() == "struct<b:boolean,mixed:string,n:bigint,x:double>"
    expected = [(True, "1", 1, 0.5, False), (None, "01", None, None, False)]
    assert_same_rows(decode_json_arrays(documents_df, "raw"), expected)
    assert_same_rows(
        decode_json_arrays(documents_df, "raw", "mixed int"),
        [(1, False), (None, False)],
    )


def test_schema_can_be_inferred_from_sample(table):
    documents_df = table("raw string", *((f"[{{'field{i}': 1}}]",) for i in range(200)))
    assert 20 < len(infer_element_schema(documents_df, "raw", share=0.25)) < 80


@settings(max_examples=4, deadline=None, database=None)
@given(people=st.lists(PERSON_STRATEGY, min_size=15, max_size=30))
def test_avro_encoding_follows_spec_and_round_trips(spark, people):
    fields = load_schema(PERSON_AVRO_SCHEMA)
    people_df = make_dataframe(
        spark, "id long, name string, country string, city string", people
    )
    messages_df = encode_avro(people_df, "message", fields).selectExpr(
        "message", "message AS copy"
    )
    expected = [
        (by_hand.encode_avro_record(person), True, *person) for person in people
    ]
    assert_same_rows(decode_avro(messages_df, "message", fields), expected)


def test_decoding_truncated_and_corrupted_avro_matches_reference(table):
    # The corrupted messages are synthetic test data.
    payload = by_hand.encode_avro_record((-70_000, "é", None, "x" * 70))
    corrupted = [
        payload[:i] + bytes([byte]) + payload[i + 1 :]
        for i in range(14)
        for byte in (0, 1, 2, 0x7F, 0x81, 0xFF)
    ]
    messages = [payload[:length] for length in range(len(payload) + 1)] + corrupted
    people = map(by_hand.read_avro_person, messages)
    expected = [
        (msg_id, person is not None, *(person or [None] * 4))
        for msg_id, person in enumerate(people)
    ]
    messages_df = table("n int, message binary", *enumerate(messages))
    decoded_df = decode_avro(messages_df, "message", load_schema(PERSON_AVRO_SCHEMA))
    assert_same_rows(decoded_df, expected)


def test_avro_supports_required_fields_and_null_first_unions(table):
    fields = [AvroField("n", "int"), AvroField("blob", "bytes", null_branch=0)]
    df = table("n int, blob binary", (-(2**31), b"\xff"), (1, None))
    messages_df = encode_avro(df, "message", fields).select("message")
    assert to_tuples(messages_df) == [
        (bytes.fromhex("ffffffff0f 02 02ff"),),
        (bytes.fromhex("02 00"),),
    ]
    assert to_tuples(decode_avro(messages_df, "message", fields)) == [
        (True, -(2**31), b"\xff"),
        (True, 1, None),
    ]
    with pytest.raises(PySparkException, match="must not be null"):
        encode_avro(
            table("n int, blob binary", (None, None)), "message", fields
        ).collect()


def test_unsupported_avro_types_are_rejected(tmp_path):
    (tmp_path / "schema.avsc").write_text(
        json.dumps({"fields": [{"name": "x", "type": ["double", "null"]}]})
    )
    with pytest.raises(ValueError, match="double"):
        load_schema(tmp_path / "schema.avsc")
