"""Feature scaling and one-hot encoding, both fitted on training data only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallywheel.functions.numeric import CONSTANT_TOLERANCE, quoted

MAX_LABELS = 10_000


class NotEnoughData(ValueError):
    """Raised when the training data is empty or, for a classifier, contains only one class."""


@dataclass(frozen=True)
class Scaler:
    """Subtracts the training mean and divides by the population standard deviation, or by 1 for a constant column.

    Spark ML's ``StandardScaler`` uses the sample standard deviation, which would change the regularisation strength.
    """

    columns: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaler:
        return cls(list(columns), [0.0] * len(columns), [1.0] * len(columns))

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> Scaler:
        """Fit the scaler, with optional frequency weights in ``weight_col``. The input must not contain nulls."""
        weight = quoted(weight_col) if weight_col else "1"
        values = [f"double({quoted(name)})" for name in columns]

        def weighted_mean_sql(term: str) -> str:
            return f"sum({weight} * {term}) / sum({weight})"

        means = list(train_df.selectExpr(*map(weighted_mean_sql, values)).first())
        if None in means:
            raise NotEnoughData("There are no training values to learn a scaling from.")
        variances = (
            weighted_mean_sql(f"pow({x} - {mean!r}D, 2)")
            for x, mean in zip(values, means)
        )
        scales = (
            f"if(max({x}) - min({x}) > {CONSTANT_TOLERANCE}, sqrt({v}), 1D)"
            for x, v in zip(values, variances)
        )
        return cls(list(columns), means, list(train_df.selectExpr(*scales).first()))

    def scaled(self) -> dict[str, Column]:
        """Return the scaled expression for each column, keyed by column name."""
        return {
            name: (F.col(quoted(name)).cast("double") - mean) / scale
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        }


@dataclass(frozen=True)
class OneHot:
    """Encodes a column as one indicator per training label, in code point order. Unseen labels encode as all zeros."""

    column: str
    labels: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> OneHot:
        label_rows = collect_per_label(
            train_df.select(column).dropna().distinct(), column
        )
        return cls(column, sorted(row[column] for row in label_rows))

    @property
    def names(self) -> list[str]:
        return [f"{self.column}={label}" for label in self.labels]

    def flags(self) -> Column:
        """Return the indicators as an array column of 0s and 1s."""
        return F.array(
            *(F.col(self.column).eqNullSafe(label) for label in self.labels)
        ).cast("array<int>")


def collect_per_label(per_label_df: DataFrame, column: str) -> list[Row]:
    """Collect a DataFrame with one row per label, raising ``ValueError`` if the cardinality exceeds ``MAX_LABELS``."""
    rows = per_label_df.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(
            f"Column {column} has more than {MAX_LABELS} labels; it cannot be one-hot encoded."
        )
    return rows
