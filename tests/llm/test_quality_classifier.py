"""Tests that the k-NN quality classifier is exact, trains only on permitted labels, and generalises."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from almoner.llm.corpus import in_fold
from almoner.llm.jobs import quality_scores
from almoner.llm.quality_classifier import (
    NeighbourModel,
    KnnConfig,
    drop_low_quality,
    score_quality,
    compute_term_vectors,
)
from almoner.runtime.staging import create_local_dataframe
from tests.llm.corpora import make_corpus, sort_rows, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(ordinary, labels):
    return NeighbourModel.train(ordinary, labels)


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, ordinary, labels
):
    scores_df = quality_scores(spark, {"documents": ordinary, "labels": labels})
    held_out_by_label = (
        scores_df.filter("held_out").join(labels, "doc_id").groupBy("quality")
    )
    assert all(
        recall > 0.95
        for _, recall in held_out_by_label.agg(
            expr("avg(int(predicted = quality))")
        ).collect()
    )

    flipped_labels = labels.withColumn(
        "quality", when(in_fold(4, 2), 1 - col("quality")).otherwise(col("quality"))
    )
    assert_same_rows(
        quality_scores(
            spark,
            {"documents": ordinary.select("doc_id", "text"), "labels": flipped_labels},
        ),
        scores_df,
    )


def test_scores_match_brute_force_cosine_knn(ordinary, model):
    texts = pa.array([row.text for row in ordinary.orderBy("doc_id").collect()])
    vectors = compute_term_vectors(texts).astype(np.float64) @ model.projection
    similarities = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ model.examples.T
    )
    neighbour_indices = np.argsort(-similarities, axis=1)[:, : model.voting.neighbours]
    expected = [
        np.average(model.labels[indices], weights=row[indices])
        for row, indices in zip(similarities, neighbour_indices)
    ]
    actual = [
        row.score for row in score_quality(ordinary, model).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_vote_includes_all_ties_for_kth_neighbour(model):
    text = pa.array([generate_text(0, 50)])
    # In one dimension the text's normalized vector is 1, so each example's coordinate is its cosine similarity.
    projection = model.projection[:, :1] * np.sign(
        compute_term_vectors(text) @ model.projection[:, :1]
    )
    similarities = np.float32([[1], [0.5], [0.5], [0.5], [0.25]])
    labels = np.array([1.0, 0, 0, 1, 1])
    for order in (slice(None), slice(None, None, -1)):
        tied_model = NeighbourModel(
            projection, similarities[order], labels[order], KnnConfig(neighbours=2)
        )
        assert tied_model.scores(text).to_pylist() == pytest.approx([1.5 / 2.5])


def test_every_row_is_scored_and_filter_matches_predictions(documents, model):
    scores = score_quality(documents, model).collect()
    assert len(scores) == documents.count() and all(
        0 <= row.score <= 1 for row in scores
    )
    accepted_df = drop_low_quality(documents, model)
    assert accepted_df.dtypes == documents.dtypes
    assert sort_rows(accepted_df.select("doc_id").collect()) == sort_rows(
        [row.doc_id] for row in scores if row.predicted
    )


def test_null_and_blank_texts_fall_back_to_mean_label(spark, model):
    scores = score_quality(
        make_corpus(spark, [(1, None), (2, ""), (3, " \n")]), model
    ).collect()
    assert [row.score for row in scores] == [model.labels.mean()] * 3


def test_training_deduplicates_examples_and_ignores_invalid_labels(spark):
    documents = make_corpus(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(1, 50)),
            (3, None),
            (4, "a"),
            (5, "b"),
            (None, "c"),
        ],
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (5, 7), (None, 1), (99, 0)]
    model = NeighbourModel.train(
        documents,
        create_local_dataframe(spark, label_rows, "doc_id bigint, quality int"),
    )
    assert model.labels.tolist() == [0.5]


def test_training_sample_respects_max_examples(ordinary, labels):
    assert (
        40
        <= len(
            NeighbourModel.train(ordinary, labels, KnnConfig(max_examples=50)).labels
        )
        <= 50
    )


def test_model_without_examples_keeps_all_documents(odd, empty, labels):
    model = NeighbourModel.train(empty, labels)
    assert {row.score for row in score_quality(odd, model).collect()} == {0.5}
    assert drop_low_quality(odd, model).count() == odd.count()
