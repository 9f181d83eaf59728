from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pipeworks.llm import near_duplicates
from pipeworks.llm.components import connected_components
from pipeworks.llm.frames import ScratchDirectory
from pipeworks.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from pipeworks.llm.order_minhash import OrderMinHash, banded_edit_distance
from pipeworks.llm.words import hash_words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

METHOD = OrderMinHash()
SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def are_near_duplicates(first: list[str], second: list[str]) -> bool:
    a, b = (
        Counter(zip(*(tokens[shift:] for shift in range(5))))
        for tokens in (first, second)
    )
    meets_jaccard_threshold = 5 * (a & b).total() >= 4 * (a | b).total()
    return meets_jaccard_threshold and 5 * edit_distance(first, second) <= max(
        len(first), len(second)
    )


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edit(tokens: list[str], rng: Random) -> list[str]:
    index = rng.randrange(len(tokens))
    return [
        *tokens[:index],
        *words(rng.randrange(3), rng.random()),
        *tokens[index + 1 :],
    ]


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(0, 25))
def test_banded_edit_distance_is_exact_within_band(first, second, band):
    distance = edit_distance(first, second)
    assert banded_edit_distance(np.array(first), np.array(second), band) == (
        distance if distance <= band else None
    )


def test_repeated_kmers_are_labelled_by_occurrence():
    base_kmers, doubled_kmers = (
        METHOD.kmers(hash_words(words(6, 1) * copies)) for copies in (2, 4)
    )
    assert len(set(doubled_kmers)) == len(doubled_kmers) and list(
        doubled_kmers[: len(base_kmers)]
    ) == list(base_kmers)


def test_sketches_are_order_sensitive():
    blocks = [words(300, seed) for seed in range(8)]
    original, reordered = (
        hash_words(sum(order, [])) for order in (blocks, blocks[::-1])
    )
    trimmed = original[30:]
    original_buckets, *variant_buckets = (
        METHOD.buckets(METHOD.kmers(hashes))
        for hashes in (original, trimmed, reordered)
    )
    collision_counts = [sum(original_buckets == buckets) for buckets in variant_buckets]
    assert collision_counts[0] >= 15 and collision_counts[1] <= 2
    assert METHOD.links(original, trimmed) and not METHOD.links(original, reordered)


def test_connected_components_of_path_and_star_graphs(spark, table):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(node, 50) for node in range(51, 90)]
        + [(50, 51)]
    )
    with ScratchDirectory(spark, "test") as scratch:
        labels = dict(
            connected_components(
                table("member bigint, pivot bigint", *edges), scratch
            ).collect()
        )
    path_labels, star_labels = (
        {labels.get(node, node) for node in nodes}
        for nodes in (range(41), range(50, 90))
    )
    assert len(path_labels) == len(star_labels) == 1 and path_labels != star_labels


def test_clusters_match_all_pairs_reference(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_WAVE", 3)
    rng, texts = Random(5), [words(70, seed) for seed in range(12)]
    for _ in range(70):
        texts.append(apply_random_edit(rng.choice(texts[8:]), rng))
    boilerplate = words(60, 99)
    texts += [boilerplate + words(rng.randint(2, 22), seed) for seed in range(100, 130)]
    texts += [apply_random_edit(text, rng) for text in texts[-15:]]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_near_duplicates(texts[a], texts[b])
    ]
    expected = label_connected_components(len(texts), edges)

    docs_df = table(
        DOCUMENT_SCHEMA,
        *((doc_id, " ".join(text), "a") for doc_id, text in enumerate(texts)),
    ).repartition(4)
    actual = sorted(find_duplicate_clusters(docs_df).collect())
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == [
        expected.count(label) for label in expected
    ]


def test_deduplicates_edge_case_rows_to_one_per_cluster(table):
    long_doc_words = words(100_000, 1)
    text = generate_text(30, 2)
    rows = [
        (3, None, None),
        (2, "", "a"),
        (4, " \n", "a"),
        (None, "tiny", "a"),
        (5, "tiny text", "a"),
    ]
    rows += [(7, text, "a")] * 30 + [
        (None, text, "b"),
        (8, text.upper(), "a"),
        (7, generate_text(30, 3), "a"),
    ]
    rows += [
        (11, " ".join(long_doc_words), "a"),
        (10, " ".join(long_doc_words[:70_000] + long_doc_words[70_040:]), "a"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).repartition(3)
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {
        2: 1,
        None: 1,
        5: 1,
        7: 2,
        10: 1,
    }
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table(DOCUMENT_SCHEMA)).collect() == []
