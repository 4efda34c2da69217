import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywheel.llm import jobs, quality_classifier
from tallywheel.llm.boosted_trees import GradientBoostingClassifier
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def checkerboard():
    matrix = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 2] > -0.2)).astype(float)
    return (
        GradientBoostingClassifier().fit(matrix[:2000], labels[:2000]),
        matrix[2000:],
        labels[2000:],
    )


def test_boosting_learns_feature_interaction(checkerboard):
    model, matrix, labels = checkerboard
    assert np.mean((model.probabilities(matrix) > 0.5) == labels) > 0.96


def test_vectorized_prediction_matches_per_tree_traversal(checkerboard):
    model, matrix, _ = checkerboard

    def predict_row(row):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert model.probabilities(matrix[:40]) == pytest.approx(
        list(map(predict_row, matrix[:40]))
    )


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    # The smaller datasets have too few held-out low-quality documents to estimate the false positive rate.
    scored_df = jobs.classify_quality(spark, large_dir)
    rows = (
        scored_df.filter("held_out")
        .join(jobs.read_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.03


def test_sampled_training_ignores_order_and_duplicates_and_model_round_trips(
    spark, tmp_path
):
    # Synthetic low-quality text: uppercase prose with exclamation marks.
    docs = documents(
        spark,
        [
            prose(n) if n % 2 else prose(n).upper().replace(" ", "!! ")
            for n in range(80)
        ],
    )
    labels = create_small_df(
        spark,
        [*((n, n % 2) for n in range(500)), (1, None), (None, 1), (2, 7)],
        LABELS_SCHEMA,
    )
    model = quality_classifier.train(docs, labels, max_rows=30)
    retrained_model = quality_classifier.train(
        docs.union(docs).repartition(3), labels.union(labels), max_rows=30
    )
    quality_classifier.save(spark, retrained_model, f"{tmp_path}/model.json")
    assert (
        quality_classifier.load(spark, f"{tmp_path}/model.json").to_json()
        == model.to_json()
    )

    conflicting_df = with_conflicting_columns(docs, "score")
    filtered_df = quality_classifier.filter_by_score(conflicting_df, model)
    assert sorted(filtered_df.collect()) == sorted(
        conflicting_df.filter(F.col("doc_id") % 2 == 1).collect()
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1), ([(3, 0)], 0, 0.3)],
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, labels, low, high):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, prose(0, 50_000)]), "score", "label"
    )
    model = quality_classifier.train(
        docs, create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low <= row.score <= high
        for row in quality_classifier.with_scores(docs, model).collect()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = quality_classifier.train(
        docs, create_small_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert quality_classifier.with_scores(docs, model).collect() == []
