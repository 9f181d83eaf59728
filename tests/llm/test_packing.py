from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pipeworks.llm.packing import (
    CREDIT_PER_TOKEN,
    ID_TYPE,
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from pipeworks.llm.tokenizing import TokenEncoder, get_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns

VOCABULARY_FILE = "word_bpe_49k.json"
# One (document lengths, weight) tuple per queue.
QUEUES_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(1, 60), max_size=5), st.integers(1, 30)), max_size=5
)


def reference_deficit_round_robin(
    token_counts: list[int], weights: list[int], window: int
) -> list[tuple[int, int]]:
    """Simulate deficit round-robin with per-queue counters and return each token's (queue, offset) in output order."""
    emitted = [0] * len(token_counts)
    deficits = [0] * len(token_counts)
    output = []
    while active_queues := [
        queue
        for queue in range(len(token_counts))
        if emitted[queue] < token_counts[queue]
    ]:
        for queue in active_queues:
            quantum = max(
                window
                * weights[queue]
                / sum(weights[other] for other in active_queues),
                1,
            )
            deficits[queue] += round(quantum * CREDIT_PER_TOKEN)
            while (
                deficits[queue] >= CREDIT_PER_TOKEN
                and emitted[queue] < token_counts[queue]
            ):
                output.append((queue, emitted[queue]))
                emitted[queue] += 1
                deficits[queue] -= CREDIT_PER_TOKEN
    return output


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, ID_TYPE).tolist()


def assert_contiguous(pieces, window: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(unpack_token_ids(piece)) <= window - piece.offset
        position += piece.length


@settings(deadline=None)
@given(QUEUES_STRATEGY, st.integers(1, 40))
def test_independent_document_splits_match_sequential_reference(queues, window):
    token_counts = [sum(lengths) for lengths, _ in queues]
    weights = [weight for _, weight in queues]
    schedule = RoundRobinSchedule(token_counts, weights, window)
    output = {}
    for queue, (lengths, _) in enumerate(queues):
        for index, length in enumerate(lengths):
            start = sum(lengths[:index])
            for _, doc_offset, size, position in zip(
                *schedule.cut(*map(np.array, ([queue], [start], [length])))
            ):
                assert (
                    size > 0 and position // window == (position + size - 1) // window
                )
                output |= {
                    position + i: (queue, start + doc_offset + i) for i in range(size)
                }
    assert output == dict(
        enumerate(reference_deficit_round_robin(token_counts, weights, window))
    )


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TokenEncoder(spark, get_tokenizer_path(name), 2)
    fragments = st.sampled_from(
        [
            " ",
            "\n",
            "\x1c",
            "\xa0",
            "́",
            "e",
            "Σ",
            "İ",
            "'s",
            "'",
            "7",
            ".",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(token_ids, encoder.dtype).tolist()
            for token_ids in encoder.token_ids(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]

    assert_token_ids_match()


def test_sequences_match_target_proportions_until_source_is_exhausted(table):
    docs_df = table(
        DOCUMENT_SCHEMA,
        *((n, generate_text(10 + n % 30, n), "aab"[n % 3]) for n in range(900)),
    ).repartition(5)
    pieces = pack_documents(
        docs_df,
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=2,
        window=100,
        weights={"a": 5},
    ).collect()
    assert_contiguous(pieces, 100)
    source_a_counts = Counter()
    for piece in pieces:
        source_a_counts[piece.sequence_id] += piece.length * (piece.source == "a")
    steady_state_counts = [
        source_a_counts[sequence_id] for sequence_id in range(max(+source_a_counts))
    ]
    assert (
        len(steady_state_counts) > 300
        and set(steady_state_counts) <= {83, 84}
        and abs(sum(steady_state_counts) - len(steady_state_counts) * 500 / 6) <= 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(table):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, generate_text(30_000, 1), "a"),
        (3, "Small one.", "b"),
        (5, "x y", "c"),
    ]
    rows += [(4, generate_text(40, 2), None)] * 2
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).selectExpr(
        "*", "1 AS ids", "2 AS queue"
    )
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(VOCABULARY_FILE), end_id=2, window=512, max_queues=2
    )
    pieces = packed_df.collect()
    sequences = {
        row[0]: row for row in assemble_sequences(packed_df, window=512).collect()
    }
    assert_contiguous(pieces, 512)
    assert {len(unpack_token_ids(row)) for row in sequences.values()} == {512}
    assert sum(row.n_tokens < 512 for row in sequences.values()) <= 1

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        token_ids = unpack_token_ids(sequences[piece.sequence_id])[
            piece.offset : piece.offset + piece.length
        ]
        actual[piece.doc_id, piece.doc_tokens].update(
            enumerate(token_ids, start=piece.start)
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    for doc_id, text, _ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, len(token_ids)].update(enumerate(token_ids))
    assert actual == expected


def test_empty_input_returns_no_rows(table):
    assert (
        pack_documents(
            table(DOCUMENT_SCHEMA), get_tokenizer_path(VOCABULARY_FILE), end_id=2
        ).collect()
        == []
    )
