"""Detect and redact personally identifiable information (PII).

Regular expressions detect fixed-format PII. A skip-chain conditional random field (CRF) detects names and secrets from
context: if a text contains "Dr. Okafor", the skip edges propagate that label to every other "Okafor", "Okafor's" and
"OKAFOR" in it. Each text is an independent graph, so tagging needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.batches import WorkerCache, text_function
from pipeworks.llm.pii_examples import generate_examples
from pipeworks.llm.pii_graph import (
    FEATURE_COUNT,
    Edge,
    build_graph,
    find_core_span,
    word_traits,
)
from pipeworks.llm.pii_patterns import Span, find_pattern_spans
from pipeworks.llm.skip_chain import Potentials, fit_potentials, compute_marginals
from pipeworks.llm.words import split_words

LABELS = ("none", "name", "secret")
SPANS_TYPE = "array<struct<kind string, start int, end int>>"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger that combines a trained skip-chain CRF with regex matching."""

    potentials: Potentials

    def with_spans(
        self, docs: DataFrame, *, text: str = "text", name: str = "spans"
    ) -> DataFrame:
        """Add a column with each text's PII spans (kind, start and exclusive end in code points), sorted by start.

        Spans of kind email, ip, card and phone may overlap each other; name and secret spans never overlap any span.
        Spans depend only on the text, so duplicate rows get the same result. Null or empty texts have no spans. An
        existing column called ``name`` is replaced, and empty input returns an empty DataFrame.
        """
        feature_lookup = _make_cached_feature_lookup(docs)

        def detect_pii(texts: pa.Array) -> list[list[Span]]:
            return self.find(texts, feature_lookup)

        return docs.withColumn(name, text_function(detect_pii, SPANS_TYPE)(text))

    def redact(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls and all other text are unchanged."""
        feature_lookup = _make_cached_feature_lookup(docs)

        def redact_batch(texts: pa.Array) -> list[str | None]:
            texts_with_spans = zip(texts, self.find(texts, feature_lookup), strict=True)
            return [
                _redact_spans(_decode_utf8(value), spans) if spans else None
                for value, spans in texts_with_spans
            ]

        return docs.withColumn(
            text, F.coalesce(text_function(redact_batch, "string")(text), text)
        )

    def find(
        self,
        texts: pa.Array,
        feature_lookup: Callable[[pa.Array], pa.Array] = word_traits,
    ) -> list[list[Span]]:
        words = split_words(texts)
        graph, positions = build_graph(words, feature_lookup(words.vocabulary))
        labels = compute_marginals(graph, self.potentials)[0].argmax(axis=0)
        positions = positions[labels > 0]
        labels = labels[labels > 0]
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1

        spans = [find_pattern_spans(_decode_utf8(value)) for value in texts]
        tagged = zip(
            doc_indices.tolist(),
            (positions - words.bounds[doc_indices]).tolist(),
            labels.tolist(),
            strict=True,
        )
        for doc_index, group in groupby(tagged, key=lambda entry: entry[0]):
            kinds_by_position = {
                position: LABELS[label] for _, position, label in group
            }
            spans[doc_index] = _merge_entity_spans(
                _decode_utf8(texts[doc_index]), kinds_by_position, spans[doc_index]
            )
        return spans


def fit_tagger(
    labeled_df: DataFrame,
    *,
    max_examples: int = 2_000,
    text: str = "text",
    spans: str = "spans",
) -> PiiTagger:
    """Train a tagger on up to ``max_examples`` texts, sampled by hash. ``spans`` must label every name and secret."""
    sample_df = (
        labeled_df.select(text, spans)
        .filter(F.isnotnull(text))
        .orderBy(F.xxhash64(text))
        .limit(max_examples)
    )
    return _fit(
        [
            (row[0], [Span(*span) for span in row[1] or ()])
            for row in sample_df.collect()
        ]
    )


@cache
def default_tagger() -> PiiTagger:
    """Return a tagger trained on synthetic examples. Use ``fit_tagger`` to train on labeled texts instead."""
    return _fit(generate_examples())


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
    words = split_words(pa.array([text for text, _ in examples], pa.large_string()))
    graph, positions = build_graph(words, word_traits(words.vocabulary))
    labels = np.array(
        [label for text, spans in examples for label in _get_word_labels(text, spans)],
        np.int64,
    )
    return PiiTagger(
        fit_potentials(
            graph,
            labels[positions],
            (len(LABELS), FEATURE_COUNT),
            len(Edge),
            _L2_PENALTY,
        )
    )


def _get_word_labels(text: str, spans: Sequence[Span]) -> list[int]:
    char_labels = bytearray(len(text))
    for kind, start, end in spans:
        if kind in LABELS:
            char_labels[start:end] = [LABELS.index(kind)] * (end - start)
    return [max(char_labels[slice(*word.span())]) for word in _WORD.finditer(text)]


def _make_cached_feature_lookup(docs: DataFrame) -> Callable[[pa.Array], pa.Array]:
    worker_cache = WorkerCache(docs.sparkSession)
    return lambda words: worker_cache.lookup(words, word_traits)


def _merge_entity_spans(
    text: str, kinds_by_position: dict[int, str], pattern_spans: list[Span]
) -> list[Span]:
    """Combine tagged words with regex spans, merging adjacent name words and skipping words that overlap a match."""
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    entities: list[Span] = []
    for position, word in enumerate(_WORD.finditer(text)):
        if kind := kinds_by_position.get(position):
            start, end = (word.start() + bound for bound in find_core_span(word[0]))
            if any(covered[start:end]):
                continue
            if (
                entities
                and kind == entities[-1].kind == "name"
                and text[entities[-1].end : start] == " "
            ):
                start = entities.pop().start
            entities.append(Span(kind, start, end))
    return sorted(pattern_spans + entities, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Redaction can expose an adjacent number, so repeat until no pattern matches."""
    while spans:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_spans(text)
    return text


def _decode_utf8(value: pa.StringScalar) -> str:
    return str(value.as_buffer(), "utf-8", "replace")
