from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallywheel.models.logistic import LogisticModel, Patterns, run_gradient_descent
from tallywheel.operators.frames import create_small_df
from tallywheel.operators.passengers import FEATURES, LABEL
from tallywheel.plans import survival
from tallywheel.session import run_concurrently
from tallywheel.sources.workspace import Workspace
from tests.plain_fits import (
    descent_history,
    logistic_design_matrix,
    newton_fit,
    probabilities,
)
from tests.support import collect_sorted_rows, run_statement, write_raw_tables

COLUMNS = [*FEATURES, LABEL]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_valid_passengers(input_dir):
    return (
        run_statement(input_dir, "clean_passengers")
        .drop_null()
        .to_pandas()
        .query("survived in (0, 1)")[COLUMNS]
    )


def build_feature_matrices(pdf):
    """Return the full design matrix, the training design matrix and the training labels."""
    is_train = pdf.split == "train"
    design_matrix = logistic_design_matrix(pdf[list(FEATURES)], is_train)
    return design_matrix, design_matrix[is_train], pdf.survived[is_train].to_numpy()


def test_clean_passengers_writes_csv_and_row_counts(spark, awkward_dir, output_dir):
    cleaned_df = survival.clean_passengers(spark, awkward_dir, output_dir)
    workspace = Workspace(spark, output_dir)
    part_file = next(Path(workspace.current("clean_passengers").path).glob("*.csv"))
    assert part_file.read_text().startswith(
        "sex,age,first_class,second_class,survived,family_size_lt4\n"
    )
    expected_counts = (
        len(run_statement(awkward_dir, "finite_passengers")),
        cleaned_df.count(),
    )
    assert collect_sorted_rows(workspace.read("clean_passenger_counts")) == [
        expected_counts
    ]


def test_classifiers_match_reference_fits_on_same_split(spark, folder, output_dir):
    survival.clean_passengers(spark, folder, output_dir)
    split_rows = collect_sorted_rows(
        survival.stratified_split(spark, folder, output_dir)
    )
    assert [row[:-1] for row in split_rows] == sorted(
        load_valid_passengers(folder).itertuples(index=False, name=None)
    )

    workspace = Workspace(spark, output_dir)
    reference_fits = {
        survival.survival_classifier: newton_fit,
        survival.survival_gradient_descent: lambda design_matrix, labels: descent_history(
            design_matrix, labels
        )[
            -1, 2:
        ],
    }
    for job, reference_fit in reference_fits.items():
        result = job(spark, folder, output_dir).toArrow()
        assert collect_sorted_rows(result.select([*COLUMNS, "split"])) == split_rows
        scored_pdf = result.to_pandas()
        design_matrix, *train_data = build_feature_matrices(scored_pdf)
        bias, *weights = parameters = reference_fit(*train_data)
        assert list(scored_pdf.probability) == pytest.approx(
            probabilities(design_matrix, parameters), abs=1e-6
        )
        assert (scored_pdf.predicted == (scored_pdf.probability >= 0.5)).all()

        reports = workspace.within(job.__name__)
        expected_weights = {**dict(zip(FEATURES, weights)), "bias": bias}
        assert dict(
            collect_sorted_rows(reports.read("weights").select("term", "weight"))
        ) == pytest.approx(expected_weights, abs=1e-5)
        test_pdf, metrics = (
            scored_pdf[scored_pdf.split == "test"],
            reports.read("test_metrics").first(),
        )
        pairwise_diffs = np.subtract.outer(
            *(
                test_pdf.probability[test_pdf.survived == label].to_numpy()
                for label in (1, 0)
            )
        )
        assert metrics.accuracy == pytest.approx(
            (test_pdf.predicted == test_pdf.survived).mean()
        )
        assert metrics.roc_auc == pytest.approx(
            np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2)
        )

    regularized_metrics, gd_metrics = (
        workspace.read(f"{job.__name__}/test_metrics").first() for job in reference_fits
    )
    confusion_matrix = [
        (0, regularized_metrics.tn, regularized_metrics.fp),
        (1, regularized_metrics.fn, regularized_metrics.tp),
    ]
    assert (
        collect_sorted_rows(workspace.read("survival_classifier/confusion_matrix"))
        == confusion_matrix
    )
    assert collect_sorted_rows(workspace.read("survival_classifier/roc_curve"))[-1][
        2:
    ] == (1.0, 1.0)
    assert workspace.read("survival_classifier/class_report").count() == 4
    differences = collect_sorted_rows(
        workspace.read("survival_gradient_descent/metric_differences").select(
            "metric", "difference"
        )
    )
    assert dict(differences) == pytest.approx(
        {m: gd_metrics[m] - regularized_metrics[m] for m in survival.HEADLINE_METRICS}
    )
    assert workspace.read("survival_gradient_descent/weight_differences").count() == 6
    assert sum(
        row.row_count for row in workspace.read("stratified_split_sides").collect()
    ) == len(split_rows)


def test_gradient_descent_history_and_weights_match_reference_on_full_dataset(
    spark, folder
):
    _, design_matrix, labels = build_feature_matrices(
        load_valid_passengers(folder).assign(split="train")
    )
    expected_history = descent_history(design_matrix, labels)
    jobs = [survival.gradient_descent_history, survival.survival_weight_comparison]
    steps, weights = run_concurrently(
        spark, lambda job: collect_sorted_rows(job(spark, folder)), jobs
    )
    actual_history = np.array(steps)
    assert actual_history == pytest.approx(expected_history, abs=1e-10)
    assert actual_history[0, 1] == pytest.approx(np.log(2))
    assert (np.diff(actual_history[:, 1]) < 0).all()

    expected_weights = sorted(
        zip(
            ["bias", *FEATURES],
            newton_fit(design_matrix, labels),
            expected_history[-1, 2:],
        )
    )
    assert weights == [
        (
            term,
            pytest.approx(newton_weight, abs=1e-6),
            pytest.approx(gd_weight, abs=1e-10),
        )
        for term, newton_weight, gd_weight in expected_weights
    ]


@pytest.mark.parametrize("learning_rate", [0.1, 12.0], ids=["smooth", "overshooting"])
def test_gradient_descent_is_independent_of_steps_per_pass(spark, learning_rate):
    df = spark.range(200).selectExpr(
        "id % 7 AS a", "id % 5 + id % 7 AS b", "int(id % 7 + id % 11 > 8) AS label"
    )
    patterns = Patterns.of(df, ["a", "b"], "label")

    def compute_history(steps_per_pass):
        steps = run_gradient_descent(
            patterns,
            learning_rate,
            tolerance=0,
            max_iterations=8,
            steps_per_pass=steps_per_pass,
        )
        return np.array([(step.loss, *step.model.terms().values()) for step in steps])

    baseline, *multi_step_histories = run_concurrently(
        spark, compute_history, [1, 3, 128]
    )
    assert len(baseline) == 8
    assert all(
        history == pytest.approx(baseline, abs=1e-11)
        for history in multi_step_histories
    )


def test_new_passengers_are_scored_using_only_saved_model(
    spark, small_dir, tmp_path, output_dir
):
    scored_df = survival.score_new_passengers(spark, small_dir, output_dir)
    ingested = run_statement(small_dir, "read_passenger_files")
    assert scored_df.count() == len(
        ingested.select(["sex", "age", "first_class", "second_class"]).drop_null()
    )

    # Synthetic passengers: two valid records, two that cannot be scored, and one deliberately malformed line.
    lines = [
        "0,29.9,NA,1,1,0,0,NA",
        "7,-0.5,3,NA,0,0,1,1",
        "NA,1,0,1,0,0,1,0",
        "0,9999999999,0,1,0,0,1,0",
        "0;1",
    ]
    input_dir = write_raw_tables(
        tmp_path / "in", raw_files=[(5, "passengers", "\n".join(["header", *lines]))]
    )
    scored_rows = collect_sorted_rows(
        survival.score_landed_passengers(spark, input_dir, output_dir)
    )
    assert [row[:6] for row in scored_rows] == [
        (5, 0, 29, 1, 0, 0),
        (5, 7, -1, 0, 0, 1),
    ]

    new_passengers_pdf = pd.DataFrame(
        [row[1:6] for row in scored_rows], columns=FEATURES
    ).assign(split="new")
    design_matrix, *train_data = build_feature_matrices(
        pd.concat(
            [load_valid_passengers(small_dir).assign(split="train"), new_passengers_pdf]
        )
    )
    assert [row[6] for row in scored_rows] == pytest.approx(
        probabilities(design_matrix[-2:], newton_fit(*train_data)), abs=1e-6
    )
    workspace = Workspace(spark, output_dir)
    assert collect_sorted_rows(
        workspace.read("rejected_passengers").select("file_id", "lacking")
    ) == [(5, "age"), (5, "sex")]
    assert workspace.read("quarantined_passengers").count() == 1


def test_single_class_supports_gradient_descent_but_not_regularized_fit(
    spark, tmp_path
):
    input_dir = write_raw_tables(
        tmp_path, passengers=[(1, float(age), 0, 1.0, 0, 0, 1, 0) for age in range(10)]
    )
    assert survival.survival_classifier(spark, input_dir).isEmpty()
    assert survival.survival_weight_comparison(spark, input_dir).isEmpty()
    assert [
        row.predicted
        for row in survival.survival_gradient_descent(spark, input_dir).collect()
    ] == [0] * 10


@pytest.mark.parametrize(
    "job",
    [
        survival.stratified_split,
        survival.survival_gradient_descent,
        survival.gradient_descent_history,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_classification_threshold_is_inclusive(spark):
    df = create_small_df(spark, [(-1e-20,), (0.0,), (2.0,)], "x double")
    model = LogisticModel.unscaled(0.0, {"x": 1.0})
    assert [row.predicted for row in model.predict(df).collect()] == [0, 1, 1]
    assert [row.predicted for row in model.predict(df, threshold=0.8).collect()] == [
        0,
        0,
        1,
    ]
