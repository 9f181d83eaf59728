"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipeworks.llm.pii import SPANS_TYPE, PiiTagger, default_tagger, fit_tagger
from pipeworks.llm.pii_examples import generate_examples
from pipeworks.llm.pii_graph import Edge
from pipeworks.llm.pii_patterns import find_pattern_spans
from pipeworks.llm.skip_chain import Graph, Potentials, compute_marginals
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    "a",
    "@",
    "b.c",
    "_",
    ".",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "255",
    "256",
    "1.2.",
    "555",
    "4111111111111111",
    "é",
)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        luhn_digits = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda span: span[1],
    )


def extract_pii_matches(text: str, tagger: PiiTagger | None = None) -> list[str]:
    return [
        text[start:end]
        for _, start, end in (tagger or default_tagger()).find(pa.array([text]))[0]
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_patterns_handle_very_long_character_runs():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "1" * 500_000 + " " + "0" * 5000 + ".1.2.3"
        )[0].kind
        == "ip"
    )


def test_message_passing_is_exact_on_a_chain():
    unary = np.random.default_rng(1).normal(size=(3, 3))
    pairwise = np.array([1.5])
    graph = Graph(
        np.array([[0, 1, 2]]),
        np.ones((1, 3)),
        np.array([0, 1]),
        np.array([1, 2]),
        np.array([0, 0]),
    )
    exact = np.zeros((3, 3))
    for labels in product(range(3), repeat=3):
        exact[labels, range(3)] += np.exp(
            unary[labels, range(3)].sum() + 1.5 * sum(np.diff(labels) == 0)
        )
    assert compute_marginals(graph, Potentials(unary, pairwise))[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=1e-3
    )


def test_skip_edges_propagate_context_cues_to_distant_and_similar_mentions():
    text = f"Then Müller left. {generate_text(3000, 1)} We met Dr. Müller in Berlin. {generate_text(3000, 2)} MULLER's plan won."
    assert extract_pii_matches(text) == ["Müller", "Müller", "MULLER"]
    unary, pairwise = default_tagger().potentials
    linear_chain_tagger = PiiTagger(
        Potentials(unary, pairwise * (np.arange(len(Edge)) == Edge.CHAIN))
    )
    assert extract_pii_matches(text, linear_chain_tagger) == ["Müller"]


def test_single_context_cue_propagates_to_many_mentions():
    assert (
        extract_pii_matches("We saw Brandt there. " * 300 + "Ask Mr. Brandt.")
        == ["Brandt"] * 301
    )


def test_context_cues_do_not_leak_across_documents():
    spans_by_doc = default_tagger().find(
        pa.array(["Ask Dr. Okafor", "Okafor is a town. Dear", "Lagos"])
    )
    assert list(map(len, spans_by_doc)) == [1, 0, 0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Dear Ngozi Adeyemi, John Smith called. Smith is out.",
            ["Ngozi Adeyemi", "John Smith", "Smith"],
        ),
        ("Set password=s3cr3t9, then retype s3cr3t9.", ["s3cr3t9", "s3cr3t9"]),
        ('token = "ab12cd34ef56ab78cd90";', ["ab12cd34ef56ab78cd90"]),
        (
            "The password is wrong. See the Apache License, commit 9f8e7d6c5b4a39281706.",
            [],
        ),
        ("Contact: Ann.Lee@example.org", ["Ann.Lee@example.org"]),
    ],
)
def test_detects_names_and_secrets_without_false_positives(text, expected):
    assert extract_pii_matches(text) == expected


def test_held_out_examples_are_tagged():
    def get_tagged_positions(spans_by_doc) -> set:
        spans = (
            (n, span) for n, doc_spans in enumerate(spans_by_doc) for span in doc_spans
        )
        return {
            (n, kind, offset)
            for n, (kind, start, end) in spans
            for offset in range(start, end)
            if texts[n][offset] != " "
        }

    texts, spans = zip(*generate_examples(200, seed=1))
    expected = get_tagged_positions(spans)
    predicted = get_tagged_positions(default_tagger().find(pa.array(texts)))
    assert len(expected & predicted) / len(expected | predicted) > 0.98


def test_tagger_learns_from_annotated_texts(table):
    names = [word.capitalize() for word in words(40, 1)]
    texts = {name: f"{name} said so in Town and {name} left" for name in names}
    rows = [
        (text, [("name", *match.span()) for match in re.finditer(name, text)])
        for name, text in texts.items()
    ]
    tagger = fit_tagger(
        table(f"text string, spans {SPANS_TYPE}", *rows, (None, None), ("", None))
    )
    assert extract_pii_matches("Okafor said no. In Lagos, Okafor won.", tagger) == [
        "Okafor",
        "Okafor",
    ]


def test_edge_case_rows_are_tagged_and_redacted(table):
    long_text = generate_text(200_000, 1)
    cases = [
        (None, None),
        ("", ""),
        (f"{long_text} a@b.example", f"{long_text} [EMAIL]"),
        *[("😀 +1 (555) 555-0100, Ms Roe", "😀 [PHONE], Ms [NAME]")] * 2,
        ("4111111111111111 10.0.0.1", "[CARD] [IP]"),
        ("root@10.0.0.1", "[EMAIL]"),
    ]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *((None, text, None) for text, _ in cases))
    )
    tagged = (
        default_tagger().with_spans(docs_df.withColumn("spans", F.lit(1))).collect()
    )
    assert [len(row.spans) for row in tagged] == [
        0,
        0,
        1,
        2,
        2,
        1,
        2,
    ] and preserves_conflicting_columns(tagged)
    assert tuple(tagged[3].spans[0]) == ("phone", 2, 19)
    assert [row.text for row in default_tagger().redact(docs_df).collect()] == [
        redacted for _, redacted in cases
    ]
    assert default_tagger().redact(table(DOCUMENT_SCHEMA)).collect() == []
