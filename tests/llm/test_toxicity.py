"""Toxicity classifier tests. All insults and group names are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest

from linesift.llm import queries
from linesift.llm.factorization import FactorizationMachine, TrainingSchedule
from linesift.llm.toxicity import fit_toxicity, score_toxicity
from linesift.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def labels(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, toxic int")
    )


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def test_detects_held_out_toxic_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(medium_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, medium_dir).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.7 and np.mean(clean_predictions) <= 0.02


def test_learns_term_interactions_that_linear_model_misses(spark):
    pairs = ["grumph zorbs", "flarn quibs", "grumph quibs", "flarn zorbs"]
    texts = [
        f"{generate_text(n, 6)} {pairs[n % 4]} {generate_text(-n, 6)}"
        for n in range(1000)
    ]
    is_toxic = np.arange(1000) % 4 < 2
    docs_df = documents(spark, enumerate(texts))
    train_labels_df = labels(spark, enumerate(is_toxic[:800].astype(int).tolist()))

    def compute_held_out_accuracy(rank):
        model = fit_toxicity(
            docs_df, train_labels_df, schedule=TrainingSchedule(rank=rank)
        )
        return np.mean(
            (score_texts(spark, model, texts[800:]) >= 0.5) == is_toxic[800:]
        )

    assert compute_held_out_accuracy(rank=8) >= 0.98
    assert compute_held_out_accuracy(rank=0) <= 0.8


def test_learns_interaction_between_mid_frequency_group_term_and_insult(spark):
    """Each group term is in 10% of texts and not predictive alone; 100 words are more frequent."""
    suffixes = ["grumph zorbs", "flarn quibs", "grumph quibs", "flarn zorbs"]
    suffixes += ["snarg", "fine"] * 8
    common_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join([*random.Random(n).sample(common_words, 30), suffixes[n % 20]])
        for n in range(4000)
    ]
    is_toxic = np.tile([True, True, False, False] + [True, False] * 8, 200)
    train_labels_df = labels(spark, enumerate(is_toxic[:3200].astype(int).tolist()))
    model = fit_toxicity(documents(spark, enumerate(texts)), train_labels_df)
    predictions = score_texts(spark, model, texts[3200:]) >= 0.5
    assert np.mean(predictions == is_toxic[3200:]) >= 0.98


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(spark):
    rows = [(n, generate_text(n, 30) + " Grumph!" * (n % 5 == 0)) for n in range(300)]
    train_labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 1),
        (900, 0),
        (905, 0),
        (906, 0),
        (12345, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, train_labels + edge_case_labels),
    )
    long_text = generate_text(0, 20_000)
    texts = [
        f"{generate_text(1000, 30)} “GRUMPH”",
        long_text + " grumph" * 500,
        long_text,
    ]
    scores = score_texts(spark, model, texts + [text for _, text in EDGE_CASE_ROWS])
    assert scores[0] >= 0.7 and scores[1] > scores[2]
    assert ((0 <= scores[3:]) & (scores[3:] < 0.5)).all()


@pytest.mark.parametrize(
    ("known", "expected"), [([], 1 / 2), ([(1, 0)], 1 / 3), ([(1, 1)], 2 / 3)]
)
def test_scores_fall_back_to_prior_without_both_classes(spark, known, expected):
    model = fit_toxicity(documents(spark, [(1, "some words")]), labels(spark, known))
    assert score_texts(spark, model, ["some words", None]) == pytest.approx(
        [expected] * 2
    )
    assert len(score_texts(spark, model, [])) == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(0, 0.3, shape) for shape in [1, 4, (4, 2)]]
    model = FactorizationMachine(*parameters)
    features = rng.random((6, 4))
    targets = np.arange(6) % 2

    def compute_log_loss():
        return -np.log(np.abs(1 - targets - model.probabilities(features))).mean()

    for parameter, gradient in zip(parameters, model.gradients(features, targets)):
        baseline_loss = compute_log_loss()
        parameter.flat[0] += 1e-7
        assert (compute_log_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-5
        )
