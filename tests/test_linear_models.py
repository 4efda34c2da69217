import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywheel.models.demand import RIDGE
from tallywheel.models.encoding import Scaler
from tallywheel.models.normal_equations import solve
from tallywheel.operators.frames import create_small_df
from tallywheel.plans import demand_models, releases
from tallywheel.sources.workspace import Workspace
from tests.plain_fits import (
    fit_baseline_model,
    compute_regression_metrics,
    feature_rows,
    ridge_predictions,
)
from tests.support import collect_sorted_rows


def close(values):
    return pytest.approx(values, rel=1e-8, abs=1e-8)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_baseline_matches_minimum_norm_least_squares(spark, folder, output_dir):
    terms, rows = fit_baseline_model(folder)
    splits = rows.groupby("split")
    expected = [
        (
            name,
            len(group),
            *map(close, compute_regression_metrics(group.total_count, group.predicted)),
        )
        for name, group in splits
    ]
    assert (
        collect_sorted_rows(demand_models.linear_baseline(spark, folder, output_dir))
        == expected
    )
    assert dict(
        collect_sorted_rows(demand_models.linear_baseline_coefficients(spark, folder))
    ) == close(terms)

    workspace = Workspace(spark, output_dir).within("linear_baseline")
    assert dict(collect_sorted_rows(workspace.read("coefficients"))) == close(terms)
    predictions = [
        row[-1] for row in collect_sorted_rows(workspace.read("test_predictions"))
    ]
    assert predictions == close(list(rows.predicted[rows.split == "test"]))


def test_baseline_diagnostics_match_test_predictions(spark, folder):
    test_pdf = fit_baseline_model(folder)[1].query("split == 'test'")
    residuals = (
        (test_pdf.total_count - test_pdf.predicted)
        .groupby(test_pdf.hour)
        .agg(["size", "mean", "std"])
    )
    assert collect_sorted_rows(
        demand_models.baseline_residuals_by_hour(spark, folder)
    ) == [
        (hour, size, close(mean), close(std) if size > 1 else None)
        for hour, size, mean, std in residuals.itertuples()
    ]
    assert collect_sorted_rows(
        demand_models.baseline_first_test_week(spark, folder)
    ) == [
        (n, row.datetime, row.total_count, close(row.predicted))
        for n, row in enumerate(test_pdf[:168].itertuples(), 1)
    ]


def test_ridge_matches_reference_for_log_and_raw_targets(spark, folder):
    rows = feature_rows(folder)
    assert collect_sorted_rows(demand_models.ridge_demand(spark, folder)) == [
        (target, row.row_no, row.split, row.total_count, close(predicted))
        for target in ("log", "raw")
        for row, predicted in zip(rows.itertuples(), ridge_predictions(rows, target))
    ]


def test_save_and_load_preserves_ridge_predictions(spark, awkward_dir):
    rows = feature_rows(awkward_dir)
    assert collect_sorted_rows(releases.model_store_promotion(spark, awkward_dir)) == [
        (alias, row.row_no, version, close(predicted))
        for alias, version, target in (
            ("candidate", 2, "log"),
            ("production", 1, "raw"),
        )
        for row, predicted in zip(rows.itertuples(), ridge_predictions(rows, target))
        if row.split == "test"
    ]


def test_scaler_does_not_amplify_floating_point_noise(spark):
    rows = [(np.sin(np.pi / 12), "a", 1.0), (np.sin(11 * np.pi / 12), "a", 3.0)]
    train_df = create_small_df(spark, rows, "x double, label string, y double")
    assert rows[0][0] != rows[1][0]
    assert Scaler.fit(train_df, ["x"]).scales == [1.0]
    assert RIDGE.fit(train_df, ["x"], "label", "y").terms() == close(
        {"intercept": 2.0, "x": 0.0, "label=a": 0.0}
    )


small_numbers = st.integers(-3, 3)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), small_numbers, small_numbers, small_numbers),
        min_size=1,
        max_size=9,
    )
)
def test_solve_returns_minimum_norm_solution_when_rank_deficient(rows):
    labels = np.array([row[0] for row in rows])
    values = np.array(
        [(x, 100 * y, 2 * x - y, 0.1, target) for _, x, y, target in rows], dtype=float
    )
    moments = [
        {
            "label": label,
            "count": len(group),
            "sums": group.sum(axis=0),
            "lows": group.min(axis=0),
            "highs": group.max(axis=0),
            "products": (group.T @ group)[np.triu_indices(5)],
        }
        for label in set(labels)
        for group in [values[labels == label]]
    ]
    design = np.column_stack(
        [values[:, :-1], *(labels == label for label in sorted(set(labels)))]
    )
    centred = np.round(design - design.mean(axis=0), 13)
    expected = np.linalg.lstsq(
        centred, values[:, -1] - values[:, -1].mean(), rcond=1e-9
    )[0]

    fitted = solve(moments, penalty=0.0, standardize=False)
    assert fitted["coefficients"] + fitted["label_effects"] == pytest.approx(
        expected, abs=1e-6
    )
