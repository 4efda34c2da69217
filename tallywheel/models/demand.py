"""Candidate models for hourly demand, with a common interface for training and prediction."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.models.linear import LeastSquares, LinearModel
from tallywheel.models.trees import Boosting, Forest, TreeModel
from tallywheel.operators.features import (
    BASELINE_FEATURES,
    CATEGORY_COL,
    MODEL_FEATURES,
)
from tallywheel.operators.frames import join_null_safe
from tallywheel.operators.metrics import ACTUAL, PREDICTED
from tallywheel.operators.splits import TRAIN, filter_split
from tallywheel.schemas import DEMAND


@dataclass(frozen=True)
class DemandModel:
    """A fitted regressor with its input schema and target transform."""

    regressor: LinearModel | TreeModel
    log_target: bool
    input_schema: dict[str, str]

    def predict(self, df: DataFrame, by_cell: bool = False) -> DataFrame:
        """Add a ``predicted`` column with the number of rentals, neither rounded nor clamped.

        With ``by_cell``, a saved tree model is evaluated once per cell of its split grid instead of once per row. This
        gives the same predictions and suits large tables, but scans the input twice.
        """
        if missing_cols := [
            name for name in self.input_schema if name not in df.columns
        ]:
            raise ValueError(f"The model needs the columns {', '.join(missing_cols)}.")
        has_grid = (
            isinstance(self.regressor, TreeModel) and self.regressor.grid is not None
        )
        scored_df = (
            self.regressor.predict_by_cell(df)
            if by_cell and has_grid
            else self.regressor.predict(df)
        )
        return (
            scored_df.withColumn(PREDICTED, F.expm1(PREDICTED))
            if self.log_target
            else scored_df
        )

    def predict_many(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but tree models score each distinct feature combination once, scanning the input twice."""
        if not isinstance(self.regressor, TreeModel):
            return self.predict(df)
        input_cols = [name for name in self.input_schema if name in df.columns]
        # The distinct inputs are small but expensive to score, so AQE must not coalesce their partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        predictions_df = self.predict(
            df.select(*input_cols).distinct().repartition(num_partitions)
        )
        return join_null_safe(
            df.drop(PREDICTED), predictions_df.hint("merge"), input_cols
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Run ``predict_many`` on labelled rows and rename the demand column to ``actual``."""
        return self.predict_many(df).withColumnRenamed(DEMAND, ACTUAL)


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a demand model. ``log_target`` trains on ln(1 + demand) to reduce skew."""

    learner: LeastSquares | Boosting | Forest
    log_target: bool = False
    features: tuple[str, ...] = MODEL_FEATURES

    def fit(self, split_df: DataFrame) -> DemandModel:
        """Fit on the training split only, so no test data leaks into the model."""
        input_cols = [*self.features, CATEGORY_COL]
        target = F.log1p(DEMAND) if self.log_target else F.col(DEMAND)
        train_df = filter_split(split_df, TRAIN).select(
            *input_cols, target.alias("target")
        )
        regressor = self.learner.fit(train_df, self.features, CATEGORY_COL, "target")
        return DemandModel(
            regressor, self.log_target, dict(train_df.drop("target").dtypes)
        )

    def describe(self) -> dict:
        """Return the settings as a plain dict for the training run's metadata."""
        return {
            "learner": type(self.learner).__name__,
            "parameters": asdict(self.learner),
            "features": [*self.features, CATEGORY_COL],
            "target": DEMAND,
            "target_transform": "log1p" if self.log_target else "none",
        }


RIDGE = LeastSquares(penalty=1.0, standardize=True)
BOOSTED = Boosting(trees=600, max_depth=6, learning_rate=0.05)
BOOSTED_SHALLOW = Boosting(trees=400, max_depth=4, learning_rate=0.05)
BOOSTED_DEEP = Boosting(trees=1200, max_depth=8, learning_rate=0.03)

# The baseline is fitted on the prepared dataset, all other recipes on the engineered features.
BASELINE_RECIPE = Recipe(LeastSquares(), features=BASELINE_FEATURES)
RECIPES = {
    "boosted_deep_raw": Recipe(BOOSTED_DEEP),
    "boosted_deep_log": Recipe(BOOSTED_DEEP, log_target=True),
    "boosted_default_raw": Recipe(BOOSTED),
    "boosted_default_log": Recipe(BOOSTED, log_target=True),
    "boosted_shallow_raw": Recipe(BOOSTED_SHALLOW),
    "boosted_shallow_log": Recipe(BOOSTED_SHALLOW, log_target=True),
    "random_forest": Recipe(Forest()),
    "ridge_raw": Recipe(RIDGE),
    "ridge_log": Recipe(RIDGE, log_target=True),
}
DEFAULT_RECIPE_NAME = "boosted_default_log"
