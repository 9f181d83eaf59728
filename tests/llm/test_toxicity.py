"""Tests for the toxicity classifier. All sentences, including the abusive ones, are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipeworks.llm.toxicity import (
    TrainingConfig,
    generate_counterfactual_pairs,
    fit_toxicity,
)
from tests.building import make_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("idiot", "moron", "worthless")


def generate_biased_examples(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate labelled examples where one identity term appears in most toxic texts and no non-toxic ones."""
    rng = Random(seed)
    filler = words(150, 0)
    examples = []
    for i in range(count):
        toxic = int(i % 4 == 0)
        signal_words = (
            [rng.choice(INSULTS), "muslim" if i % 20 else "person"]
            if toxic
            else ["christian"]
        )
        sentence = rng.choices(filler, k=12) + signal_words
        rng.shuffle(sentence)
        examples.append((" ".join(sentence) + ".", toxic))
    return examples


def fit_model(spark, **config_overrides):
    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(generate_biased_examples(400, 1))
    ]
    labelled_df = make_dataframe(spark, "doc_id bigint, text string, toxic int", rows)
    return fit_toxicity(
        labelled_df.drop("toxic"),
        labelled_df.drop("text"),
        TrainingConfig(**config_overrides),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_held_out_sentences_are_classified(model):
    texts, labels = zip(*generate_biased_examples(200, 2))
    assert list(model.probabilities(pa.array(texts)) >= 0.5) == list(labels)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, model
):
    neutral_texts = pa.array(
        [
            f"My neighbour is {group} and bakes bread."
            for group in ("Muslim", "Christian", "Hindu")
        ]
    )
    baseline_scores = fit_model(spark, pairing=0).probabilities(neutral_texts)
    paired_scores = model.probabilities(neutral_texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        paired_scores.max() < 0.1 and paired_scores.max() - paired_scores.min() < 0.01
    )


def test_flags_unseen_insult_inflections_when_stem_frequency_is_high(spark):
    rng, filler = Random(3), words(150, 0)

    def generate_inflected_text(length: int, seed: int) -> str:
        return " ".join(
            [
                *rng.choices(filler, k=length),
                *(f"grö{suffix}" for suffix in words(2, seed)),
            ]
        )

    # The stem appears in as many non-toxic texts as toxic ones, but at a much lower relative term frequency.
    rows = [(doc_id, generate_inflected_text(60, doc_id), 1) for doc_id in range(1, 21)]
    rows += [
        (doc_id, generate_inflected_text(3000, doc_id), 0) for doc_id in range(21, 41)
    ]
    rows += [
        (doc_id, " ".join(rng.choices(filler, k=60)), 0) for doc_id in range(41, 141)
    ]
    labelled_df = make_dataframe(spark, "doc_id bigint, text string, toxic int", rows)
    inflection_model = fit_toxicity(labelled_df.drop("toxic"), labelled_df.drop("text"))
    unseen_texts = pa.array(
        [
            generate_inflected_text(length, seed)
            for length in (60, 3000)
            for seed in range(200, 210)
        ]
    )
    assert (
        list(inflection_model.probabilities(unseen_texts) >= 0.5)
        == [True] * 10 + [False] * 10
    )


def test_identity_terms_are_swapped_as_whole_words_within_their_group():
    pairs = generate_counterfactual_pairs(
        ["A Man and a mango", "Nobody"], [("man", "woman"), ("old", "young")]
    )
    assert list(pairs) == [("A Man and a mango", "A woman and a mango")]


def test_edge_case_rows_are_scored(table, model):
    long_text = generate_text(200_000, 1)
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, long_text, "a"),
        (3, f"{long_text},IDIOT!", "a"),
        *[(4, "“Moron”", "a")] * 2,
    ]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).withColumn(
        "score", F.lit("old")
    )
    scored = model.with_score(docs_df).collect()
    assert [row.score >= 0.5 for row in scored] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert 0 < scored[0].score == scored[1].score and preserves_conflicting_columns(
        scored
    )
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[:3]
    assert model.with_score(table(DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, "x", "a"), (1, None, "a"), (2, "fine", "a"), (2, "fine", "a")]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(table, rows):
    labels_df = table(
        LABEL_SCHEMA, (None, 1), (1, 0), (2, None), (2, 0), (2, 0), (9, 1)
    )
    model = fit_toxicity(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)), labels_df
    )
    assert (model.probabilities(pa.array(["", "x", "idiot"])) < 0.5).all()
