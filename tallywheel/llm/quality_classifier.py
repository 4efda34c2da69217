"""Document quality classifier using gradient-boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents, with features computed in Spark. It consists of a few
arrays whose size is fixed by the hyperparameters, so scoring takes one pass over the corpus with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.llm.boosted_trees import GradientBoostingClassifier, FlatTreeEnsemble
from tallywheel.llm.columns import sanitize_text
from tallywheel.llm.text_features import FEATURE_NAMES, feature_matrix
from tallywheel.session import materialize_as_table
from tallywheel.sources.files import Files

MAX_TRAINING_ROWS = 50_000
# Below 0.5 to favour recall: dropping a good document costs more than keeping a borderline one.
THRESHOLD = 0.3


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: GradientBoostingClassifier = GradientBoostingClassifier(),
    text: str = "text",
) -> FlatTreeEnsemble:
    """Train a model on at most ``max_rows`` labelled documents, sampled deterministically by ``doc_id`` hash.

    Features come from the text only. Labels other than 0 and 1, or with no matching document, are ignored, and rows
    are deduplicated. If there are no valid labels, every document scores 0.5.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(feature_matrix(texts)), pa.list_(pa.float32()))

    valid_df = (
        labels.select("doc_id", F.col(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    valid_df = valid_df.join(docs.select("doc_id"), "doc_id", "semi")
    sort_keys = [F.xxhash64("doc_id"), "label"]
    sampled_df = valid_df.orderBy(*sort_keys).limit(max_rows)
    labelled_df = docs.select("doc_id", sanitize_text(text).alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    features_df = materialize_as_table(
        labelled_df.select(
            "doc_id", "label", extract_features("text").alias("features")
        )
    )
    # Reapply the limit because a doc_id can match multiple texts.
    sample = (
        features_df.distinct().orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    )

    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(features, sample["label"].to_numpy().astype(np.float64))


def score(model: FlatTreeEnsemble, text: str = "text") -> Column:
    """Return the predicted probability of label 1. Identical texts get the same score; null is treated as empty."""

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(feature_matrix(texts)))

    return predict_proba(sanitize_text(text))


def with_scores(
    docs: DataFrame,
    model: FlatTreeEnsemble,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column (1 if the score is at least ``threshold``, else 0)."""
    scored_df = docs.withColumn("score", score(model, text))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_score(
    docs: DataFrame,
    model: FlatTreeEnsemble,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return documents that score at least ``threshold``, preserving the input schema."""
    return docs.filter(score(model, text) >= threshold)


def save(spark: SparkSession, model: FlatTreeEnsemble, path: str) -> None:
    """Save a model as a new JSON file on any file system accessible to Spark."""
    Files(spark, path).create_json(path, {"inputs": FEATURE_NAMES, **model.to_json()})


def load(spark: SparkSession, path: str) -> FlatTreeEnsemble:
    model_json = Files(spark, path).read_json(path)
    if tuple(model_json["inputs"]) != FEATURE_NAMES:
        raise ValueError(
            f"The model in {path} was trained on other features; train it again."
        )
    return FlatTreeEnsemble.from_json(model_json)
