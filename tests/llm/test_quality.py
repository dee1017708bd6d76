"""Tests for the quality classifier, including evaluation on held-out documents."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import plans, quality
from tablewright.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_sigmoid,
    ngram_features,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    select,
)
from tests.support import assert_rows, rows_of

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labelled_corpus(num_docs):
    """Generate synthetic documents and labels, corrupting every third text with uppercase or symbols."""
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
    ]
    texts = [generate_text(doc_id, 40) for doc_id in range(num_docs)]
    rows = [
        (doc_id, text if doc_id % 3 else corruptions[doc_id % 2](text), None)
        for doc_id, text in enumerate(texts)
    ]
    return rows, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(num_docs)]


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a a b", "", "b a", " ", "a"]
    features, offsets = ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            features[offsets[index] : offsets[index + 1]].tolist()
            == ngram_features(pa.array([text]))[0].tolist()
        )


def test_coordinate_descent_matches_grid_search_hinge_loss():
    rng = np.random.default_rng(0)
    values = rng.normal(size=60)
    labels = np.where(values + rng.normal(size=60) > 0.3, 1, -1)

    def compute_loss(weight, bias):
        return (weight**2 + bias**2) / 2 + np.maximum(
            0, 1 - labels * (weight * values + bias)
        ).sum()

    fitted_params = dual_coordinate_descent(
        [(np.array([0]), np.array([value])) for value in values],
        labels.tolist(),
        1,
        1.0,
    )
    grid = np.linspace(-3, 3, 121)
    assert compute_loss(*fitted_params) <= 1.005 * min(
        compute_loss(weight, bias) for weight in grid for bias in grid
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=8000)
    labels = rng.random(8000) < 1 / (1 + np.exp(-1.5 * margins + 1))
    assert fit_sigmoid(margins, labels) == pytest.approx((1.5, -1), abs=0.15)


def test_quality_scores_are_accurate_on_held_out_documents(spark, sample_data):
    path = str(Path(sample_data.path).with_name("sf0.01"))
    scored_rows = rows_of(plans.quality_scores(spark, path))
    labels = dict(select(path, "SELECT doc_id, quality FROM labels"))
    assert sorted(row[:1] for row in scored_rows) == select(
        path, "SELECT doc_id FROM documents ORDER BY 1"
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_averaged_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "_NGRAMS_PER_SHARD", 3000)
    rows, labels = generate_labelled_corpus(200)
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    docs_df = create_documents_df(spark, rows)
    model, flipped_model = (
        plans.quality_model(
            docs_df, create_documents_df(spark, label_rows, LABEL_SCHEMA)
        )
        for label_rows in (labels, flipped_labels)
    )
    assert np.allclose(
        model.weights, flipped_model.weights
    ) and model.sigmoid == pytest.approx(flipped_model.sigmoid)
    filtered_df = drop_low_quality(docs_df, model)
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "clash") for doc_id, label in labels if label],
    )


@pytest.mark.parametrize(
    "labels",
    [
        [
            (1, 0),
            (2, 0),
            (3, None),
            (4, 1),
            (4, 1),
            (5, 0),
            (5, 1),
            (-(2**63), 1),
            (None, 1),
            (9, 7),
        ],
        [(4, 1)],
    ],
    ids=["odd labels", "one class"],
)
def test_all_edge_case_rows_are_scored(spark, labels):
    docs_df = create_documents_df(spark, generate_edge_case_documents())
    scored_df = score_quality(
        docs_df,
        train_quality_model(docs_df, create_documents_df(spark, labels, LABEL_SCHEMA)),
    )
    scores = rows_of(scored_df.select("doc_id", "score"))
    assert len(scores) == len(generate_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_documents_df(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_quality(
        create_documents_df(spark, generate_edge_case_documents()), model
    )
    assert_rows(scored_df.select("score", "predicted").distinct(), [(0.5, 1)])
    assert_rows(score_quality(create_documents_df(spark, []), model), [])
