import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipeworks.llm.batches import get_bytes_and_offsets
from pipeworks.llm.repeats import remove_repeated_substrings
from pipeworks.llm.suffix_buckets import (
    split_into_segments,
    find_repeated_windows,
    sort_suffixes,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abab"]), max_size=30).map(
        b"".join
    ),
    max_size=5,
)


def find_repeated_window_offsets(texts: list[bytes], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        [text[start : start + window] for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {start for start, ngram in enumerate(ngrams) if counts[ngram] > 1}
        for ngrams in ngrams_by_doc
    ]


def reference_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    for text, starts in zip(encoded, find_repeated_window_offsets(encoded, window)):
        removal_mask = bytearray(len(text))
        for start in starts:
            removal_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def assert_removal_matches_reference(rows, window: int) -> None:
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert actual == reference_remove_repeats([row.text for row in rows], window)


@settings(deadline=None)
@given(TEXTS_STRATEGY.filter(any), st.randoms())
def test_bucket_pointer_refinement_sorts_suffixes(texts, rng):
    groups, shifts = (
        np.array([rng.randrange(upper_bound) for _ in texts]) for upper_bound in (2, 6)
    )
    sort_keys = [
        (shifts[n] + start, groups[n], text[start:])
        for n, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffix_array = sort_suffixes(
        *get_bytes_and_offsets(pa.array(texts)), groups, shifts
    )
    assert [sort_keys[suffix] for suffix in suffix_array] == sorted(sort_keys)


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 20), st.integers(0, 12))
def test_grouping_segments_by_anchor_finds_all_repeats(
    texts, anchor_length, extra_length
):
    window, (data, offsets) = anchor_length + extra_length, get_bytes_and_offsets(
        pa.array(texts, pa.binary())
    )
    splits = split_into_segments(data, offsets, window, anchor_length)
    actual = [set() for _ in texts]
    assert splits.windows.sum() == sum(max(len(text) - window + 1, 0) for text in texts)
    if segments := [
        bytes(data[start : start + count + window - 1])
        for start, count in zip(splits.start, splits.windows)
    ]:
        anchors = [
            segment[offset : offset + anchor_length]
            for segment, offset in zip(segments, splits.anchor_offset)
        ]
        groups = np.array(list(map(anchors.index, anchors)))
        occurrence_counts = np.ones(len(anchors))
        runs = find_repeated_windows(
            *get_bytes_and_offsets(pa.array(segments)),
            groups,
            window - splits.anchor_offset,
            occurrence_counts,
            window,
        )
        for segment, first, last in zip(*runs):
            base_offset = splits.start[segment] - offsets[splits.owner[segment]]
            actual[splits.owner[segment]] |= set(
                range(base_offset + first, base_offset + last + 1)
            )
    assert actual == find_repeated_window_offsets(texts, window)


def test_splitting_skewed_anchors_preserves_results(table):
    rng, boilerplate = Random(1), generate_text(12, 0)
    shared_passages = [boilerplate[: 40 + i % 50] for i in range(150)]
    texts = [
        "".join([*rng.choices("ab", k=30), passage, *rng.choices("é ", k=30)])
        for passage in shared_passages
    ]
    docs_df = table(
        DOCUMENT_SCHEMA, *((doc_id, text, "a") for doc_id, text in enumerate(texts))
    ).repartition(4)
    assert_removal_matches_reference(
        remove_repeated_substrings(docs_df, window=60, max_variants=3).collect(), 60
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text(60_000, 1)
    passage = generate_text(100, 2)
    repeated_text = generate_text(50, 3)
    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        long_text[-201:],
        "x" * 200,
        "y" * 201,
        f"{repeated_text}|{repeated_text}",
    ]
    texts += [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
    ]
    texts += [long_text[1000:1150], long_text[1150:1300]]
    rows = [(doc_id % 3 or None, text, None) for doc_id, text in enumerate(texts)] + [
        (7, generate_text(40, 4), "a")
    ] * 2
    actual = remove_repeated_substrings(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).withColumn(
            "kept", F.lit(1)
        )
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        rows
    ) and preserves_conflicting_columns(actual)
    assert_removal_matches_reference(actual, 200)


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_substrings(table(DOCUMENT_SCHEMA)).collect() == []
