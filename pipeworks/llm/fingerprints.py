"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A run of ``k`` words is a closed syncmer if, of its runs of ``s`` words, the one with the smallest hash is its first or
its last. That depends on nothing outside the run, so a passage has the same anchors wherever it stands. Among any
``k - s`` consecutive runs one is chosen, so texts that share ``2k - s - 1`` words in a row share an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.frames import let

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"฀-๿぀-鿿"
_WORD = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"


def closed_syncmers(text: Column | str, k: int = 6, s: int = 2) -> Column:
    """A text's fingerprint: its anchors in order, as structs of ``position`` (in words, from 0) and ``hash``.

    About ``2 / (k - s + 1)`` of all positions are anchors. Case matters; the kind and amount of white space do not. A
    minimum that ties with an edge counts as lying there. A text too short to hold a syncmer has one anchor that stands
    for all its words, and a null or blank text has none.
    """
    if not 0 < s < k:
        raise ValueError("The inner length must be positive and less than k")
    inner_runs = k - s + 1

    def anchor(position: Column, words: Column) -> Column:
        return F.struct(position.alias("position"), F.xxhash64(words).alias("hash"))

    def starts(words: Column, length: int) -> Column:
        return F.sequence(F.lit(0), F.size(words) - length)

    def closed_starts(words: Column) -> Column:
        def is_closed(inner: Column, start: Column) -> Column:
            at_edge = F.least(inner[start], inner[start + (inner_runs - 1)])
            return at_edge == F.array_min(F.slice(inner, start + 1, inner_runs))

        hashes = F.transform(
            starts(words, s), lambda start: F.xxhash64(F.slice(words, start + 1, s))
        )
        return let(
            hashes,
            lambda inner: F.filter(
                starts(words, k), lambda start: is_closed(inner, start)
            ),
        )

    def anchors(words: Column, chosen: Column) -> Column:
        found = F.transform(
            chosen, lambda start: anchor(start, F.slice(words, start + 1, k))
        )
        whole = F.array_repeat(
            anchor(F.lit(0), words), F.least(F.size(words), F.lit(1))
        )
        return F.when(F.size(chosen) > 0, found).otherwise(whole)

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0),
        lambda words: let(
            F.when(F.size(words) >= k, closed_starts(words)),
            lambda chosen: anchors(words, chosen),
        ),
    )


def with_fingerprint(
    docs: DataFrame,
    *,
    text: str = "text",
    name: str = "fingerprint",
    k: int = 6,
    s: int = 2,
) -> DataFrame:
    """Add the ``closed_syncmers`` of each whole text, replacing any column called ``name``. No rows move or merge."""
    return docs.withColumn(name, closed_syncmers(text, k, s))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' anchors, wherever they stand. Two blank texts are alike: 1."""
    shared = F.size(F.array_intersect(first["hash"], second["hash"]))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(first["hash"], second["hash"]))),
        F.lit(1.0),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as ``position:HASH`` for each anchor, joined by commas."""
    written = F.transform(
        fingerprint,
        lambda anchor: F.concat_ws(":", anchor["position"], F.hex(anchor["hash"])),
    )
    return F.array_join(written, ",")


def locate_passages(
    docs: DataFrame,
    passages: DataFrame,
    *,
    doc_id: str = "doc_id",
    passage_id: str = "passage_id",
    min_anchors: int = 2,
) -> DataFrame:
    """Where passages stand in documents. Both tables need a ``fingerprint`` column.

    Shared anchors vote for the word ``offset`` at which the passage would start. Returns doc_id, passage_id, offset,
    anchors and coverage, the share of the passage's anchors found there. Repeated rows vote once.
    """

    def anchors(rows: DataFrame, id_column: str, side: str) -> DataFrame:
        owner = F.col(id_column).alias(f"{side}_id")
        total = F.size("fingerprint").alias(f"{side}_anchors")
        return rows.select(owner, total, F.inline("fingerprint")).withColumnRenamed(
            "position", f"in_{side}"
        )

    shared = anchors(docs, doc_id, "doc").join(
        anchors(passages, passage_id, "passage"), "hash"
    )
    votes = F.count_distinct("in_passage")
    places = shared.groupBy(
        "doc_id", "passage_id", (F.col("in_doc") - F.col("in_passage")).alias("offset")
    )
    counted = places.agg(
        votes.alias("anchors"), (votes / F.max("passage_anchors")).alias("coverage")
    )
    return counted.filter(F.col("anchors") >= min_anchors)
