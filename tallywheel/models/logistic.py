"""Logistic regression: L2-regularised with Spark ML, or unregularised with plain gradient descent.

Both train on *patterns*: distinct combinations of features and label, weighted by row count. This is equivalent to
training on the original rows, and encoded features have few distinct patterns regardless of the dataset size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.functions.numeric import cross_entropy, sigmoid
from tallywheel.models.encoding import NotEnoughData, Scaler
from tallywheel.operators.frames import create_small_df
from tallywheel.operators.metrics import PREDICTED
from tallywheel.operators.splits import COPIES
from tallywheel.session import cached, materialize

PROBABILITY_COL = "probability"
THRESHOLD = 0.5
MAX_ITERATIONS = 1000
SOLVER_TOLERANCE = 1e-12

STEPS_PER_PASS = 128
EVALUATIONS_PER_TASK = 1_000_000
# Approximation error is quadratic in the distance from an evaluated point, so at this distance it is below rounding.
FORECAST_TOLERANCE = 1e-8
MODEL_SCHEMA = "term string, weight double, mean double, scale double, place int"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with a bias and one weight per scaled feature."""

    scaler: Scaler
    bias: float
    weights: list[float]

    @classmethod
    def unscaled(cls, bias: float, weights: Mapping[str, float]) -> LogisticModel:
        """Create a model whose weights apply to unscaled features."""
        return cls(Scaler.identity(list(weights)), bias, list(weights.values()))

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LogisticModel:
        """Load a model from the output of ``as_table``."""
        *weight_rows, bias_row = sorted(model_df.collect(), key=lambda row: row.place)
        columns, weights, means, scales, _ = map(list, zip(*weight_rows))
        return cls(Scaler(columns, means, scales), bias_row.weight, weights)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its weight, mean and scale, followed by a row for the bias."""
        scaling = [*zip(self.scaler.means, self.scaler.scales), (None, None)]
        rows = [
            (*term, *scaling[position], position)
            for position, term in enumerate(self.terms().items())
        ]
        return create_small_df(spark, rows, MODEL_SCHEMA)

    def terms(self) -> dict[str, float]:
        return {**dict(zip(self.scaler.columns, self.weights)), "bias": self.bias}

    def margin(self) -> Column:
        """Return the log-odds of the positive class."""
        products = (
            weight * feature
            for weight, feature in zip(self.weights, self.scaler.scaled().values())
        )
        return sum(products, start=F.lit(self.bias))

    def predict(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns, predicting 1 at or above ``threshold``."""
        margin = self.margin()
        is_positive = margin >= math.log(threshold / (1 - threshold))
        return df.withColumns(
            {PROBABILITY_COL: sigmoid(margin), PREDICTED: is_positive.cast("int")}
        )

    def loss_and_gradient(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return a single row with the row count, the mean cross-entropy and its gradient."""
        error = F.col(PROBABILITY_COL) - F.col(label_col)
        per_row_exprs = {
            "loss": cross_entropy(F.col(label_col), F.col(PROBABILITY_COL)),
            "grad_bias": error,
            **{
                f"grad_{name}": error * feature
                for name, feature in self.scaler.scaled().items()
            },
        }
        averages = (F.avg(expr).alias(name) for name, expr in per_row_exprs.items())
        return self.predict(df).agg(F.count("*").alias("row_count"), *averages)


@dataclass(frozen=True)
class Patterns:
    """Distinct training patterns with their row counts, and a scaler fitted with those counts as weights."""

    counts: DataFrame
    label: str
    scaler: Scaler

    @classmethod
    def of(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Patterns:
        counts_df = train_df.groupBy(*feature_cols, label_col).agg(
            F.count("*").alias(COPIES)
        )
        return cls.of_counts(materialize(counts_df), feature_cols, label_col)

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Patterns:
        """Build from pre-aggregated patterns that already have a ``copies`` column."""
        return cls(counts_df, label_col, Scaler.fit(counts_df, feature_cols, COPIES))

    def model(self, params: np.ndarray) -> LogisticModel:
        """Build a model from a parameter vector holding the bias followed by the weights."""
        bias, *weights = params.tolist()
        return LogisticModel(self.scaler, bias, weights)


class DescentStep(NamedTuple):
    """The loss before a gradient descent update, and the model after it."""

    loss: float
    model: LogisticModel


def fit_regularized(patterns: Patterns) -> LogisticModel:
    """Minimise the summed cross-entropy plus half the squared L2 norm of the weights. The bias is not penalised."""
    num_rows, num_classes = patterns.counts.agg(
        F.sum(COPIES), F.count_distinct(patterns.label)
    ).first()
    if num_classes < 2:
        raise NotEnoughData("The training rows hold only one class.")
    features = array_to_vector(F.array(*patterns.scaler.scaled().values()))
    # Spark ML averages the loss, so the penalty is divided by the number of rows.
    spark_model = LogisticRegression(
        labelCol=patterns.label,
        weightCol=COPIES,
        regParam=1 / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=SOLVER_TOLERANCE,
    ).fit(patterns.counts.withColumn("features", features))
    return patterns.model(np.array([spark_model.intercept, *spark_model.coefficients]))


def run_gradient_descent(
    patterns: Patterns,
    learning_rate: float = 0.1,
    tolerance: float = 1e-6,
    max_iterations: int = MAX_ITERATIONS,
    steps_per_pass: int = STEPS_PER_PASS,
) -> list[DescentStep]:
    """Run full-batch gradient descent from zero until the loss changes by less than ``tolerance``.

    Spark aggregates each step's loss and gradient over the cached patterns. Job startup costs far more than the
    aggregation, so each job evaluates ``steps_per_pass`` steps. This setting affects the result only through rounding.
    A value of 1 runs one job per step, which needs about a tenth of the compute and suits many millions of patterns.
    """
    num_patterns, num_rows = patterns.counts.agg(F.count("*"), F.sum(COPIES)).first()
    features = F.array(F.lit(1.0), *patterns.scaler.scaled().values()).alias("x")
    train_df = patterns.counts.select(
        features,
        F.col(patterns.label).alias("y"),
        (F.col(COPIES) / num_rows).alias("share"),
    )
    initial_forecast = np.zeros((steps_per_pass, 1 + len(patterns.scaler.columns)))
    steps = []

    with cached(
        train_df.repartition(
            math.ceil(num_patterns * steps_per_pass / EVALUATIONS_PER_TASK)
        )
    ) as cached_df:
        for loss, params in islice(
            _descent_path(cached_df, initial_forecast, learning_rate), max_iterations
        ):
            steps.append(DescentStep(loss, patterns.model(params)))
            if len(steps) > 1 and abs(loss - steps[-2].loss) < tolerance:
                break
    return steps


def _descent_path(
    train_df: DataFrame, forecast: np.ndarray, learning_rate: float
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each step's loss and updated parameters, starting from the first point of the forecast trajectory.

    Each pass evaluates the loss at every forecast point. Steps are yielded while the actual trajectory matches the
    forecast, which always holds for the first point. The remaining evaluations refine the forecast, which converges
    roughly quadratically (Lim et al., "Parallelizing non-linear sequential models over the sequence length", 2024).
    """
    aggregates = _loss_aggregates(forecast.shape[1])
    while True:
        evaluations = _evaluate_loss_at_points(train_df, aggregates, forecast)
        params, next_forecast = forecast[0], []
        for point, loss, gradient, hessian in chain(
            evaluations, repeat(evaluations[-1])
        ):
            delta = params - point
            next_params = params - learning_rate * (gradient + hessian @ delta)
            if next_forecast or not np.allclose(
                params, point, rtol=0, atol=FORECAST_TOLERANCE, equal_nan=True
            ):
                next_forecast.append(params)
            else:
                yield float(loss + gradient @ delta), next_params
            if len(next_forecast) == len(forecast):
                break
            params = next_params
        forecast = np.array(next_forecast)


def _loss_aggregates(num_params: int) -> Column:
    """Build one array expression with the mean cross-entropy, its gradient and the lower triangle of its Hessian."""
    gradient_terms = (f"(p - y) * x[{index}]" for index in range(num_params))
    hessian_terms = (
        f"p * (1 - p) * x[{row}] * x[{column}]"
        for row, column in zip(*np.tril_indices(num_params))
    )
    loss = F.sum(F.col("share") * cross_entropy(F.col("y"), F.col("p")))
    return F.array(
        loss,
        *(
            F.expr(f"sum(share * {term})")
            for term in chain(gradient_terms, hessian_terms)
        ),
    )


def _evaluate_loss_at_points(
    train_df: DataFrame, aggregates: Column, points: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return ``(point, loss, gradient, hessian)`` for each point, computed in a single aggregation.

    The points are passed as one literal that codegen references, so all passes reuse the same compiled code.
    """
    num_points, num_params = points.shape
    indexed_points = F.posexplode(
        F.from_json(F.lit(json.dumps(points.tolist())), "array<array<double>>")
    )
    margin = F.expr(
        " + ".join(f"x[{index}] * w[{index}]" for index in range(num_params))
    )
    margins_df = train_df.select("*", indexed_points.alias("point", "w")).withColumn(
        "margin", margin
    )
    totals_by_point = dict(
        margins_df.withColumn("p", sigmoid(F.col("margin")))
        .groupBy("point")
        .agg(aggregates)
        .collect()
    )
    totals = np.array([totals_by_point[point] for point in range(num_points)])

    hessians, (rows, columns) = np.empty(
        (num_points, num_params, num_params)
    ), np.tril_indices(num_params)
    hessians[:, rows, columns] = hessians[:, columns, rows] = totals[
        :, 1 + num_params :
    ]
    return list(zip(points, totals[:, 0], totals[:, 1 : 1 + num_params], hessians))
