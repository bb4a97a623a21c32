"""Test the toxicity classifier. The insults are synthetic test data."""

import math
import random

import numpy as np
import pytest

from routemark.llm.toxicity import (
    FtrlConfig,
    fit_toxicity_model,
    ftrl_proximal,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def compute_holdout_accuracy(spark, rows, is_toxic, **fit_kwargs):
    """Train on the first 75% of the rows, evaluate on the rest, and return ``(accuracy, model)``."""
    n_training = len(rows) * 3 // 4
    labels_df = create_labels_df(
        spark, [(doc_id, int(is_toxic(doc_id))) for doc_id, _ in rows[:n_training]]
    )
    model = fit_toxicity_model(make_documents_df(spark, rows), labels_df, **fit_kwargs)
    scores = score_toxicity(
        make_documents_df(spark, rows[n_training:]), model
    ).collect()
    return (
        np.mean([(score >= 0.5) == is_toxic(doc_id) for doc_id, score in scores]),
        model,
    )


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(1)
    config = FtrlConfig(alpha=0.5, l1=0.3, l2=0.2, n_epochs=1)
    examples = [
        (
            np.array(rng.sample(range(20), 4)),
            np.array([0.5, 1, 1, 2]),
            rng.random() < 0.4,
        )
        for _ in range(60)
    ]
    z, n = [0.0] * 20, [0.0] * 20

    def weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for feature_indices, values, label in (
        examples[index] for index in np.random.default_rng(0).permutation(60)
    ):
        p = 1 / (
            1 + math.exp(-sum(weight(i) * x for i, x in zip(feature_indices, values)))
        )
        for i, x in zip(feature_indices, values):
            g = (p - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * weight(i)
            n[i] += g * g
    assert ftrl_proximal(examples, 20, config) == pytest.approx(
        [weight(i) for i in range(20)], abs=1e-4
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"max_examples": 200}, {"max_training_bytes": 80_000}]
)
def test_sparse_model_detects_insults(spark, bounds):
    insults = ["nincompoop", "Blockheads", "DUNCE", "numbskull"]
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {insults[i % 4] * (i % 5 == 0)} {generate_text(-i, 20)}",
        )
        for i in range(800)
    ]
    accuracy, model = compute_holdout_accuracy(
        spark, rows, lambda doc_id: doc_id % 5 == 0, **bounds
    )
    assert accuracy > 0.98
    assert len(model.slots) < 150


def test_skip_grams_capture_patterns_missed_by_unigrams_and_bigrams(spark):
    rng = random.Random(0)
    rows = []
    for i in range(1200):
        first, last = ("you", "fool") if i % 2 else ("fool", "you")
        rows.append(
            (i, f"x{rng.random():.6f}".replace(".", "") + f" {first} y{i} {last} z{i}")
        )
    assert (
        compute_holdout_accuracy(spark, rows, lambda doc_id: doc_id % 2 == 1)[0] > 0.98
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(i, 20) + " dunce" * (i % 2)) for i in range(80)),
    ]
    labels = [(100 + i, i % 2) for i in range(80)] * 2 + [
        (None, 1),
        (1, 0),
        (2, None),
        (7, 0),
        (7, 1),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity_model(docs_df, create_labels_df(spark, labels))
    scores = score_toxicity(docs_df, model).collect()
    assert sorted(str(row.doc_id) for row in scores) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {dict(scores)[1]}
    assert dict(scores)[1] == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    assert np.array_equal(
        fit_toxicity_model(
            make_documents_df(spark, rows[::-1], 1), create_labels_df(spark, labels)
        ).weights,
        model.weights,
    )


def test_score_is_one_half_without_training_examples(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert score_toxicity(
        make_documents_df(spark, [(1, "any text")]), model
    ).collect() == [(1, 0.5)]
