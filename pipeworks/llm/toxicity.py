"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression over binary word, stem and bigram features. Some identity terms appear mostly
in toxic training examples, so a naive model learns to flag the terms themselves. To reduce this bias, each labelled
sentence containing an identity term is paired with counterfactuals that substitute other terms, and the loss penalises
any difference between their logits.

Weights are non-negative and each feature counts once. A long text contains almost every short stem, so short stems
count only when they are *frequent* in the text; this lets a few labels cover all inflections of an insult. The other
features cannot be diluted by benign text. An auxiliary loss trains on toxic examples using only those features, to
simulate toxic content embedded in a long document.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    mix_uint64,
    text_function,
)
from pipeworks.llm.fitting import minimise_with_adam
from pipeworks.llm.frames import ScratchDirectory
from pipeworks.llm.words import EncodedWords, decoded, hash_words, split_words

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

STEM_LETTERS = 5
# A stem of one of these lengths is frequent in a text if it prefixes at least 1 in FREQUENT_ONE_IN of its words.
FREQUENT_STEM_LETTERS = (3, 4, 5, 7)
FREQUENT_ONE_IN = 200
# Minimum toxic-to-clean odds ratio for a candidate feature.
MIN_ODDS_RATIO = 20.0
# A feature must occur in this many toxic examples to be trained to flag a long text alone. Fewer could be chance.
MIN_BURIED_EXAMPLES = 5

# This bit of a feature hash is set only for frequent stems.
_FREQUENT_STEM_FLAG = 1 << 62
_SENTENCE = re.compile(r"[^.!?\n]{1,400}")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‹›‚‘’„“”–—…"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for training on the driver, and weights for the loss terms.

    The log loss has class weight 1 for clean examples and ``toxic_weight`` for toxic ones, to offset class imbalance.
    ``buried_weight`` scales the auxiliary loss on toxic examples with their frequent stems removed.
    """

    max_examples: int = 30_000
    max_features: int = 4_000
    max_sentences: int = 2_000
    toxic_weight: float = 8.0
    buried_weight: float = 1.0
    pairing: float = 1.0
    lasso: float = 0.1
    ridge: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model: sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def with_score(
        self, docs_df: DataFrame, *, text: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add each text's toxicity probability as column ``name``, replacing any existing column of that name.

        The score depends only on the text, so duplicate rows score the same. Null and empty texts get the lowest score.
        """
        return docs_df.withColumn(
            name, text_function(self.probabilities, "double")(text)
        )

    def drop_toxic(
        self, docs_df: DataFrame, *, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs_df.filter(
            text_function(self.probabilities, "double")(text) < threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.bias + _build_feature_matrix(texts, self.features).times(self.weights)
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the documents for up to ``max_examples`` labels, sampled by id hash. A label of 1 means toxic.

    Feature extraction and selection run in Spark; only the examples' selected features and the sentences containing
    identity terms are collected. Labels with a null id or value are ignored. Examples are deduplicated by text and are
    toxic if any duplicate is labelled toxic. If there are no toxic examples, every text scores below 0.5.
    """
    sampled_labels_df = labels_df.select(
        F.col(doc_id).alias("id"), (F.col(label).cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels_df = (
        sampled_labels_df.distinct()
        .orderBy(F.xxhash64("id"), "toxic")
        .limit(config.max_examples)
    )
    texts_df = docs_df.select(
        F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    with ScratchDirectory(docs_df.sparkSession, "toxicity") as scratch:
        labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "id").groupBy("id")
        labelled_df = labelled_df.agg(
            F.min("text").alias("text"), F.max("toxic").alias("toxic")
        )
        examples_df = scratch.store(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        features = _select_features(examples_df, config.max_features)
        feature_matrix, labels = _collect_examples(examples_df, features)
        pairs = list(
            generate_counterfactual_pairs(
                _collect_identity_sentences(examples_df, config), config.identity_terms
            )
        )
    originals, counterfactuals = (
        _build_feature_matrix(
            pa.array([pair[side] for pair in pairs], pa.string()), features
        )
        for side in (0, 1)
    )
    weights, bias = _fit(
        features, feature_matrix, labels, originals, counterfactuals, config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def generate_counterfactual_pairs(
    sentences: Sequence[str], term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) pairs, replacing one identity term with each other term in its group."""
    for sentence in sentences:
        words = set(re.findall(r"\w+", sentence.lower()))
        for group in term_groups:
            for term in filter(words.__contains__, group):
                pattern = re.compile(rf"\b{re.escape(term)}\b", re.IGNORECASE)
                yield from (
                    (sentence, pattern.sub(replacement, sentence))
                    for replacement in group
                    if replacement != term
                )


class _SparseBinaryMatrix(NamedTuple):
    """A binary matrix in coordinate (COO) format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


class _Stems(NamedTuple):
    """Hashes of the distinct stems of one length, and the stem index of each vocabulary word."""

    hashes: np.ndarray
    numbers: np.ndarray

    def of(self, words: EncodedWords) -> np.ndarray:
        return self.hashes[self.numbers][words.codes]

    def frequent_in(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's frequent stems and the corresponding text indices."""
        flat_indices, counts = np.unique(
            words.owners() * len(self.hashes) + self.numbers[words.codes],
            return_counts=True,
        )
        text_indices, stem_indices = np.divmod(flat_indices, max(len(self.hashes), 1))
        is_frequent = counts * FREQUENT_ONE_IN >= np.diff(words.bounds)[text_indices]
        return self.hashes[stem_indices[is_frequent]], text_indices[is_frequent]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, stems, bigrams and frequent stems, and the corresponding text indices."""
    data, offsets = get_bytes_and_offsets(texts)
    normalised_bytes = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE).lower(), np.uint8
    )
    words = split_words(to_binary_array(normalised_bytes, offsets).view(pa.string()))
    normalised_vocab = [
        word.strip(_OTHER_PUNCTUATION).lower() for word in decoded(words.vocabulary)
    ]
    word_hashes = hash_words(normalised_vocab)[words.codes]
    stems = {
        length: _extract_stems(normalised_vocab, length)
        for length in {STEM_LETTERS, *FREQUENT_STEM_LETTERS}
    }
    next_word_hashes = np.roll(word_hashes, -1)
    next_word_hashes[words.bounds[words.bounds > 0] - 1] = 0
    presence_hashes = np.concatenate(
        [
            word_hashes,
            stems[STEM_LETTERS].of(words),
            mix_uint64(word_hashes) + next_word_hashes,
        ]
    ).view(np.int64)
    frequent_hashes, text_indices = zip(
        *(stems[length].frequent_in(words) for length in FREQUENT_STEM_LETTERS),
        strict=True,
    )
    hashes = np.concatenate(
        [
            presence_hashes & ~_FREQUENT_STEM_FLAG,
            np.concatenate(frequent_hashes).view(np.int64) | _FREQUENT_STEM_FLAG,
        ]
    )
    return hashes, np.concatenate(
        [*[words.owners()] * 3, *text_indices], dtype=np.int32
    )


def _extract_stems(vocabulary: Sequence[str], stem_length: int) -> _Stems:
    encoded = pc.utf8_slice_codeunits(
        pa.array(vocabulary, pa.large_string()), 0, stem_length
    ).dictionary_encode()
    return _Stems(hash_words(decoded(encoded.dictionary)), encoded.indices.to_numpy())


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> _SparseBinaryMatrix:
    hashes, text_indices = _extract_features(texts)
    # A lookup table on the low 16 bits rejects most hashes faster than a binary search.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[features.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    columns = np.minimum(
        np.searchsorted(features, hashes[candidates]), len(features) - 1
    )
    flat_indices = text_indices[candidates].astype(np.int64) * len(features) + columns
    rows, columns = np.divmod(
        np.unique(flat_indices[features[columns] == hashes[candidates]]),
        max(len(features), 1),
    )
    return _SparseBinaryMatrix(rows, columns, (len(texts), len(features)))


def _select_features(examples_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most strongly associated with toxicity, by chi-squared statistic."""

    def extract_distinct_features(texts: pa.Array) -> list[np.ndarray]:
        hashes, text_indices = _extract_features(texts)
        end_offsets = np.cumsum(np.bincount(text_indices, minlength=len(texts)))
        sorted_hashes = map(
            np.sort,
            np.split(hashes[np.argsort(text_indices, kind="stable")], end_offsets[:-1]),
        )
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_hashes
        ]

    count_exprs = F.count_if("toxic").alias("in_toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("in_clean")
    total_toxic, total_clean = map(float, examples_df.agg(*count_exprs).first())
    feature_col = F.explode_outer(
        text_function(extract_distinct_features, "array<bigint>")("text")
    ).alias("feature")
    counts_df = (
        examples_df.select("toxic", feature_col)
        .groupBy("feature")
        .agg(*count_exprs)
        .filter(F.isnotnull("feature"))
    )

    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    odds_ratio = (
        (n_toxic + 0.5)
        / (total_toxic - n_toxic + 0.5)
        * (total_clean - n_clean + 0.5)
        / (n_clean + 0.5)
    )
    doc_freq = n_toxic + n_clean
    chi2_score = (n_toxic * total_clean - n_clean * total_toxic) ** 2 / (
        doc_freq * (total_toxic + total_clean + 1 - doc_freq)
    )
    top_features_df = (
        counts_df.filter((n_toxic > 1) & (odds_ratio >= MIN_ODDS_RATIO))
        .orderBy(chi2_score.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features_df.collect()], np.int64)
    )


def _collect_examples(
    examples_df: DataFrame, features: np.ndarray
) -> tuple[_SparseBinaryMatrix, np.ndarray]:
    def extract_feature_indices(texts: pa.Array) -> list[np.ndarray]:
        feature_matrix = _build_feature_matrix(texts, features)
        return np.split(
            feature_matrix.columns.astype(np.int32),
            np.searchsorted(feature_matrix.rows, np.arange(1, len(texts))),
        )

    indices_col = text_function(extract_feature_indices, "array<int>")("text").alias(
        "columns"
    )
    table = (
        examples_df.select(F.xxhash64("text").alias("order"), "toxic", indices_col)
        .toArrow()
        .sort_by("order")
    )
    feature_indices = table["columns"].combine_chunks()
    shape = (table.num_rows, len(features))
    feature_matrix = _SparseBinaryMatrix(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        shape,
    )
    return feature_matrix, table["toxic"].to_numpy().astype(float)


def _collect_identity_sentences(
    examples_df: DataFrame, config: TrainingConfig
) -> list[str]:
    term_hashes = np.unique(
        hash_words(term for group in config.identity_terms for term in group).view(
            np.int64
        )
    )

    def find_matching_indices(texts: pa.Array) -> np.ndarray:
        return np.unique(_build_feature_matrix(texts, term_hashes).rows)

    def extract_identity_sentences(texts: pa.Array) -> list[list[str]]:
        matches = [[] for _ in texts]
        text_indices = find_matching_indices(texts)
        for index, text in zip(
            text_indices, decoded(texts.take(text_indices)), strict=True
        ):
            sentences = pa.array(_SENTENCE.findall(text), pa.string())
            matches[index] = sentences.take(
                find_matching_indices(sentences)
            ).to_pylist()
        return matches

    sentence_col = F.explode_outer(
        text_function(extract_identity_sentences, "array<string>")("text")
    ).alias("sentence")
    sentences_df = examples_df.select(sentence_col).dropna()
    sampled_df = (
        sentences_df.distinct()
        .orderBy(F.xxhash64("sentence"))
        .limit(config.max_sentences)
    )
    return [row.sentence for row in sampled_df.collect()]


def _fit(
    features: np.ndarray,
    examples: _SparseBinaryMatrix,
    labels: np.ndarray,
    originals: _SparseBinaryMatrix,
    counterfactuals: _SparseBinaryMatrix,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    sample_weights = np.where(labels, config.toxic_weight, 1)
    aux_feature_mask = (features & _FREQUENT_STEM_FLAG == 0) & (
        examples.transposed_times(labels) >= MIN_BURIED_EXAMPLES
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        errors = (_sigmoid(bias + examples.times(weights)) - labels) * sample_weights
        aux_errors = (
            (_sigmoid(bias + examples.times(weights * aux_feature_mask)) - 1)
            * labels
            * config.buried_weight
        )
        log_loss_grad = (
            examples.transposed_times(errors)
            + examples.transposed_times(aux_errors) * aux_feature_mask
        )
        scaled_logit_diffs = (
            2
            * config.pairing
            * (originals.times(weights) - counterfactuals.times(weights))
        )
        pairing_grad = originals.transposed_times(
            scaled_logit_diffs
        ) - counterfactuals.transposed_times(scaled_logit_diffs)
        weight_grad = (
            log_loss_grad + pairing_grad + config.lasso + config.ridge * weights
        )
        # Treat the empty text as one additional clean example.
        return np.append(weight_grad, errors.sum() + aux_errors.sum() + _sigmoid(bias))

    num_features = examples.shape[1]
    parameters = minimise_with_adam(
        compute_gradient,
        num_features + 1,
        steps=600,
        rate=0.3,
        lowest=np.append(np.zeros(num_features), -np.inf),
    )
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))
