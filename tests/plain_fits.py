"""In-memory NumPy reference implementations used to validate the distributed model fits."""

import numpy as np
import pandas as pd

from tallywheel.operators.features import (
    BASELINE_FEATURES,
    MODEL_FEATURES,
    TIME_ORDER_COLUMNS,
)
from tests.support import run_statement


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def compute_regression_metrics(actual, predicted):
    """Return RMSE, MAE and R²."""
    error = rmse(actual, predicted)
    return (
        error,
        float(np.mean(np.abs(actual - predicted))),
        1 - error**2 / np.var(actual),
    )


def split_chronologically(df):
    df = df.reset_index(drop=True)
    return df.assign(split=np.where(df.index < int(0.8 * len(df)), "train", "test"))


def feature_rows(data_dir):
    return split_chronologically(
        run_statement(data_dir, "engineered_features").to_pandas().sort_values("row_no")
    )


def standardize(values, is_train):
    values = values.astype(float)
    train = values[is_train]
    return (values - train.mean()) / train.std(ddof=0).where(train.nunique() > 1, 1.0)


def fit_linear_model(df, numeric_cols, target, penalty):
    """Fit a linear model and return its coefficients and predictions.

    Uses minimum-norm least squares if ``penalty`` is zero, and ridge regression on standardised features otherwise.
    """
    is_train = df.split == "train"
    design = (
        standardize(df[list(numeric_cols)], is_train)
        if penalty
        else df[list(numeric_cols)].astype(float)
    )
    for category in sorted(set(df.conditions[is_train])):
        design[f"conditions={category}"] = (df.conditions == category).astype(float)
    feature_means = design[is_train].mean()
    target_mean = target[is_train].mean()
    inputs = np.vstack(
        [
            design[is_train] - feature_means,
            np.sqrt(penalty) * np.eye(len(feature_means)),
        ]
    )
    weights = np.linalg.lstsq(
        inputs,
        np.append(target[is_train] - target_mean, np.zeros(len(feature_means))),
        rcond=1e-10,
    )[0]
    coefficients = {
        "intercept": target_mean - feature_means @ weights,
        **dict(zip(design.columns, weights)),
    }
    return coefficients, target_mean + (design - feature_means) @ weights


def fit_baseline_model(data_dir):
    prepared_df = (
        run_statement(data_dir, "final_dataset")
        .to_pandas()
        .dropna(subset=[*BASELINE_FEATURES, "conditions"])
    )
    df = split_chronologically(
        prepared_df.sort_values(list(TIME_ORDER_COLUMNS), na_position="first")
    )
    coefficients, predicted = fit_linear_model(
        df, BASELINE_FEATURES, df.total_count, penalty=0
    )
    return coefficients, df.assign(predicted=predicted)


def ridge_predictions(df, target_scale):
    if target_scale == "log":
        return np.expm1(
            fit_linear_model(df, MODEL_FEATURES, np.log1p(df.total_count), penalty=1)[1]
        )
    return fit_linear_model(df, MODEL_FEATURES, df.total_count, penalty=1)[1]


def logistic_design_matrix(features: pd.DataFrame, is_train):
    """Return an intercept column followed by the standardised features."""
    return np.column_stack([np.ones(len(features)), standardize(features, is_train)])


def probabilities(inputs, parameters):
    return 1 / (1 + np.exp(-inputs @ parameters))


def newton_fit(inputs, label):
    """Fit logistic regression by Newton's method, minimising summed cross-entropy plus half the squared weights."""
    parameters = np.zeros(inputs.shape[1])
    penalty = np.diag([0.0] + [1.0] * (inputs.shape[1] - 1))
    for _ in range(30):
        p = probabilities(inputs, parameters)
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty
        parameters -= np.linalg.solve(
            hessian, inputs.T @ (p - label) + penalty @ parameters
        )
    return parameters


def descent_history(inputs, label):
    """Run gradient descent and return one row per step: iteration number, pre-update loss and updated parameters."""
    parameters = np.zeros(inputs.shape[1])
    history = []
    while len(history) < 2 or (
        len(history) < 1000 and abs(history[-1][1] - history[-2][1]) >= 1e-6
    ):
        p = probabilities(inputs, parameters)
        parameters = parameters - 0.1 * inputs.T @ (p - label) / len(label)
        history.append(
            [
                len(history) + 1,
                -np.log(np.where(label == 1, p, 1 - p)).mean(),
                *parameters,
            ]
        )
    return np.array(history)
