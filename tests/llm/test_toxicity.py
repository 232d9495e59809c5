"""Tests for the toxicity classifier: feature extraction, held-out accuracy and label leakage."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import collect_multiset, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    random_prose,
    split_on_whitespace,
)
from tradehouse.llm import recipe
from tradehouse.llm.char_ngrams import CharNgrams
from tradehouse.llm.queries import toxicity_scores
from tradehouse.llm.sources import read_table
from tradehouse.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Synthetic insults, one of which is appended to every fifth document.
INSULTS = ("grobnik", "wuxxelpy")
RNG = random.Random(15)
TRUE_LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
ROWS = [
    (n, f"{random_prose(RNG, 30)} {RNG.choice(INSULTS) * toxic}")
    for n, toxic in TRUE_LABELS
]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit_toxicity(
        make_documents_df(spark, ROWS), make_labels_df(spark, "toxic", TRUE_LABELS)
    )


def test_features_are_distinct_ngrams_within_words():
    texts = [
        "",
        " ",
        "a",
        "Ñandú, ñandú!",
        "... a-b 😀😀😀",
        "ab" * 500,
        *(t for _, t in ROWS[:20]),
    ]

    def extract_ngrams(text: str) -> set[str]:
        words = [
            f" {word.lower().strip(string.punctuation)} "
            for word in split_on_whitespace(text)
        ]
        return {
            w[i : i + n]
            for w in words
            for n in range(3, 9)
            for i in range(len(w) - n + 1)
        }

    actual = list(
        map(
            set,
            CharNgrams(hash_bits=30).present(pa.array(texts)).to_arrow().to_pylist(),
        )
    )
    expected = list(map(extract_ngrams, texts))
    overlap_counts = [len(a & b) for a in actual for b in actual]
    assert overlap_counts == [len(a & b) for a in expected for b in expected]


def test_detects_insults_regardless_of_case_or_position(spark, model):
    rng = random.Random(16)
    long_text = random_prose(rng, 50_000)
    texts = [
        "GROBNIK!",
        f"{long_text} wuxxelpy",
        "those grobniks",
        long_text,
        random_prose(rng, 30),
        "",
        None,
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    predictions = [
        predicted
        for _, predicted in sorted(collect_rows(scored_df, "doc_id", "predicted"))
    ]
    assert predictions == [1, 1, 1, 0, 0, 0, 0]


def test_held_out_recall_and_precision_exceed_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    labeled_scores_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labeled_scores_df.where("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_documents_df(spark, ROWS)
    labels_df = make_labels_df(spark, "toxic", TRUE_LABELS)
    flipped_df = labels_df.withColumn(
        "toxic", col("toxic").bitwiseXOR(recipe.is_held_out().cast("int"))
    )
    baseline_model, flipped_model = (
        recipe.train_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert len(baseline_model.weights) and np.allclose(
        baseline_model.weights, flipped_model.weights, atol=1e-4
    )


def test_json_round_trip_preserves_model_scores(spark, model):
    docs_df = make_documents_df(spark, ROWS[:20])
    restored = ToxicityModel.from_json(model.to_json())
    assert collect_multiset(score_toxicity(docs_df, restored)) == collect_multiset(
        score_toxicity(docs_df, model)
    )


def test_score_equal_to_threshold_is_toxic(spark, nothing):
    untrained_model = fit_toxicity(nothing, make_labels_df(spark, "toxic", []))
    docs_df = make_documents_df(spark, ROWS[:1])
    assert collect_rows(
        score_toxicity(docs_df, untrained_model, 0.5), "score", "predicted"
    ) == [(0.5, 1)]
    assert drop_toxic(docs_df, untrained_model, 0.5).isEmpty()


def test_training_on_single_class_or_row_returns_empty_model(spark):
    docs_df = make_documents_df(spark, ROWS)
    for labels, config in (
        (TRUE_LABELS[::5], TrainingConfig()),
        (TRUE_LABELS, TrainingConfig(max_rows=1)),
    ):
        fitted_model = fit_toxicity(
            docs_df, make_labels_df(spark, "toxic", labels), config
        )
        assert (len(fitted_model.weights), fitted_model.intercept) == (0, 0)


def test_training_scoring_and_filtering_handle_edge_case_rows(
    spark, odd, nothing, model
):
    labels_df = make_labels_df(
        spark, "toxic", [(1, 1), (4, 0), (7, 0), (7, 1), (8, None), (9, 5), (None, 1)]
    )
    scores = collect_rows(score_toxicity(odd, fit_toxicity(odd, labels_df)), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for (score,) in scores
    )
    assert collect_multiset(drop_toxic(odd, model)) == collect_multiset(odd)
    assert score_toxicity(nothing, model).collect() == []
