"""Least squares and ridge regression on numeric features and one categorical feature, for one or many series.

Spark reduces the rows to sums of products per category label in a single aggregation; only the resulting normal
equations are solved in Python. Spark ML's ``LinearRegression`` fits one model at a time, and gives arbitrary
coefficients when all one-hot indicators are included along with an intercept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.numeric import quoted
from tallywheel.models.encoding import NotEnoughData, OneHot, collect_per_label
from tallywheel.models.normal_equations import solve
from tallywheel.operators.metrics import PREDICTED
from tallywheel.schemas import to_ddl

FIT_COLUMNS = {
    "means": "array<double>",
    "scales": "array<double>",
    "coefficients": "array<double>",
    "labels": "array<string>",
    "label_effects": "array<double>",
    "intercept": "double",
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Coefficients apply to ``(feature - mean) / scale``; unseen labels contribute zero."""

    numeric: list[str]
    category: str
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    labels: list[str]
    label_effects: list[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""
        prediction = _prediction_expr(
            self.numeric, self.category, lambda name: F.lit(getattr(self, name))
        )
        return df.withColumn(PREDICTED, prediction)

    def terms(self) -> dict[str, float]:
        """Return the intercept and all coefficients, keyed by name."""
        names = ["intercept", *self.numeric, *OneHot(self.category, self.labels).names]
        return dict(
            zip(names, [self.intercept, *self.coefficients, *self.label_effects])
        )

    def save(self, _model_dir: str) -> dict:
        """Return the model state for ``load``. The model is small enough to need no separate files."""
        return asdict(self)

    @classmethod
    def load(cls, _model_dir: str, state: dict) -> LinearModel:
        return cls(**state)


@dataclass(frozen=True)
class LeastSquares:
    """Minimum-norm least squares, or ridge regression when ``penalty`` is nonzero."""

    penalty: float = 0.0
    standardize: bool = False

    def fit(
        self,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        category_col: str,
        target_col: str,
    ) -> LinearModel:
        """Fit a single model on all rows."""
        moments = collect_per_label(
            _aggregate_moments(train_df, numeric_cols, category_col, target_col),
            category_col,
        )
        if not moments:
            raise NotEnoughData("There are no training rows.")
        return LinearModel(
            list(numeric_cols),
            category_col,
            **solve(moments, self.penalty, self.standardize),
        )

    def fit_each(
        self,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        category_col: str,
        target_col: str,
        series_col: str,
    ) -> DataFrame:
        """Fit one model per series, each returned as a row of ``FIT_COLUMNS``. Nothing is collected to the driver."""
        penalty = self.penalty
        standardize = self.standardize

        def solve_series(moments: pd.DataFrame) -> pd.DataFrame:
            params = solve(moments.to_dict("records"), penalty, standardize)
            return pd.DataFrame([{series_col: moments[series_col].iloc[0], **params}])

        schema = to_ddl({series_col: dict(train_df.dtypes)[series_col], **FIT_COLUMNS})
        return (
            _aggregate_moments(
                train_df, numeric_cols, category_col, target_col, [series_col]
            )
            .groupBy(series_col)
            .applyInPandas(solve_series, schema)
        )


def predict_per_series(
    df: DataFrame,
    models_df: DataFrame,
    numeric_cols: Sequence[str],
    category_col: str,
    series_col: str,
) -> DataFrame:
    """Apply the models from ``LeastSquares.fit_each``. Rows whose series has no model are dropped."""
    return df.join(models_df, series_col).select(
        *df.columns,
        _prediction_expr(numeric_cols, category_col, F.col).alias(PREDICTED),
    )


def _aggregate_moments(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    category_col: str,
    target_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    values = [f"double({quoted(name)})" for name in (*numeric_cols, target_col)]
    moment_exprs = {
        "sums": [f"sum({x})" for x in values],
        "lows": [f"min({x})" for x in values],
        "highs": [f"max({x})" for x in values],
        "products": [
            f"sum({x} * {y})" for x, y in combinations_with_replacement(values, 2)
        ],
    }
    aggregates = (
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in moment_exprs.items()
    )
    return train_df.groupBy(*group_cols, F.col(category_col).alias("label")).agg(
        F.count("*").alias("count"), *aggregates
    )


def _prediction_expr(
    numeric_cols: Sequence[str], category_col: str, get_param: Callable[[str], Column]
) -> Column:
    means, scales, coefficients = map(get_param, ("means", "scales", "coefficients"))
    effect = F.try_element_at(
        F.map_from_arrays(get_param("labels"), get_param("label_effects")),
        F.col(category_col),
    )
    terms = (
        coefficients[i] * (F.col(name).cast("double") - means[i]) / scales[i]
        for i, name in enumerate(numeric_cols)
    )
    return sum(terms, start=get_param("intercept") + F.coalesce(effect, F.lit(0.0)))
