from random import Random

from pyspark.sql import functions as F

from pipeworks.llm.fingerprints import (
    format_fingerprint,
    closed_syncmers,
    jaccard_similarity,
    locate_passages,
    with_fingerprint,
)
from tests.inspecting import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def test_closed_syncmers_are_kmers_with_minimum_smer_at_either_end(table):
    words = Random(1).choices("abcde", k=400)
    bigrams_df = table(
        "pair array<string>", *((words[start : start + 2],) for start in range(399))
    )
    smer_hashes = [row[0] for row in bigrams_df.select(F.xxhash64("pair")).collect()]
    expected_starts = [
        start
        for start in range(395)
        if min(smer_hashes[start : start + 5])
        in (smer_hashes[start], smer_hashes[start + 4])
    ]
    anchors = (
        table("text string", (" ".join(words),))
        .select(closed_syncmers("text"))
        .first()[0]
    )
    assert [anchor.position for anchor in anchors] == expected_starts
    assert max(b - a for a, b in zip(expected_starts, expected_starts[1:])) <= 4
    assert len({anchor.hash for anchor in anchors}) == len(
        {tuple(words[start : start + 6]) for start in expected_starts}
    )


def test_locates_passage_regardless_of_surrounding_text(table):
    passage = generate_text(60, 1)
    docs_df = table(
        DOCUMENT_SCHEMA,
        (1, f"{generate_text(17, 2)}\n{passage} {generate_text(40, 3)}", "a"),
        (2, generate_text(200, 4), "a"),
    )
    passages_df = table("passage_id int, text string", (9, passage), (9, passage))
    (match,) = locate_passages(
        with_fingerprint(docs_df), with_fingerprint(passages_df)
    ).collect()
    assert (match.doc_id, match.passage_id, match.offset, match.coverage) == (
        1,
        9,
        17,
        1.0,
    )


def test_jaccard_similarity_reflects_text_overlap(table):
    prefix = generate_text(400, 1)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (prefix, prefix.replace(" ", "\n ")),
        (None, " "),
        (f"{prefix} {generate_text(200, 2)}", f"{prefix} {generate_text(200, 3)}"),
    ]
    pairs += [
        (cjk_text, cjk_text[:128]),
        (prefix, generate_text(400, 4)),
        ("two words", "other words"),
        ("word", None),
    ]
    similarity_df = table("a string, b string", *pairs).select(
        jaccard_similarity(closed_syncmers("a"), closed_syncmers("b"))
    )
    assert [round(2 * row[0]) / 2 for row in similarity_df.collect()] == [
        1,
        1,
        0.5,
        0.5,
        0,
        0,
        0,
    ]


def test_handles_edge_case_rows(table):
    long_text = generate_text(200_000, 1)
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "short", "a"),
        (2, "short", "a"),
        (3, long_text, "a"),
        (4, "x " * 9, "a"),
    ]
    result_df = with_fingerprint(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).withColumn(
            "fingerprint", F.lit(1)
        )
    )
    actual = (
        result_df.withColumn("written", format_fingerprint(F.col("fingerprint")))
        .drop("fingerprint")
        .collect()
    )
    assert preserves_conflicting_columns(actual)
    assert (
        actual[0].written == actual[1].written == ""
        and actual[2].written == actual[3].written != ""
    )
    assert int(actual[4].written.rpartition(",")[2].partition(":")[0]) >= 199_990
    assert actual[5].written.count(":") == 4
    assert "Python" not in get_physical_plan(result_df)
    assert with_fingerprint(table(DOCUMENT_SCHEMA)).collect() == []
