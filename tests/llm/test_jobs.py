"""Test the built-in jobs on generated tables against brute-force reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pipeworks.llm import jobs
from pipeworks.llm.sql import NEAREST_EMBEDDINGS
from pipeworks.llm.tables import read_table
from pipeworks.llm.tokenizing import get_tokenizer_path
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.test_near_duplicates import (
    are_near_duplicates,
    label_connected_components,
)
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_sharding import assert_balanced_and_contiguous


@pytest.fixture(scope="module")
def texts(spark, generated_dir) -> dict[int, str]:
    return dict(
        sorted(
            read_table(spark, generated_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


def test_pii_report(spark, generated_dir, texts):
    report = jobs.pii_report(spark, generated_dir).collect()
    assert len(report) == len(texts) and any(row.n_email for row in report)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and sum(
            row[1:5]
        ) == len(spans)


def test_document_shards(spark, generated_dir, texts):
    sharded_rows = jobs.document_shards(spark, generated_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in sharded_rows], expected)
    assert_balanced_and_contiguous(sharded_rows, jobs.SHARDS)


def test_near_duplicate_clusters(spark, generated_dir, texts):
    doc_ids = list(texts)
    tokens = [text.lower().split() for text in texts.values()]
    token_sets = list(map(set, tokens))
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(doc_ids)), 2)
        if 3 * len(token_sets[a] & token_sets[b]) >= len(token_sets[a])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if tokens[a] == tokens[b]
        or len(tokens[a]) >= 5
        and are_near_duplicates(tokens[a], tokens[b])
    ]
    expected = zip(
        doc_ids,
        (doc_ids[index] for index in label_connected_components(len(doc_ids), edges)),
    )
    assert_same_rows(jobs.near_duplicate_clusters(spark, generated_dir), expected)


def test_nearest_embeddings(spark, generated_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, generated_dir), generated_dir, NEAREST_EMBEDDINGS
    )


def test_toxicity_scores_on_held_out_documents(spark, generated_dir):
    larger_dir = generated_dir.replace("sf0.001", "sf0.1")
    scored = (
        jobs.toxicity_scores(spark, larger_dir)
        .join(read_table(spark, larger_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


def test_packed_pieces(spark, generated_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.VOCABULARY))
    pieces_by_doc = defaultdict(list)
    for piece in sorted(jobs.packed_pieces(spark, generated_dir).collect()):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        offset = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.ids_crc32) == (
                offset,
                crc32(token_ids[offset : offset + piece.length]),
            )
            offset += piece.length
        assert offset == len(token_ids) == pieces_by_doc[doc_id][0].doc_tokens


def test_repeated_passage_report(spark, generated_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, retained_bytes) in zip(
            texts.items(), reference_remove_repeats(list(texts.values()), 200)
        )
    ]
    assert_same_rows(jobs.repeated_passage_report(spark, generated_dir), expected)


def test_source_mixture(spark, generated_dir, texts):
    rows_by_source = defaultdict(list)
    for row in jobs.source_mixture(spark, generated_dir).collect():
        assert row.size == len(texts[row.doc_id].encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )
    total_words = sum(len(text.encode().split()) for text in texts.values())
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * total_words
    )
