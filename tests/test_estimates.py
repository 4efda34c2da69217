"""Test that the approximate jobs stay within their documented error bounds."""

import math

import pytest

from tallywheel.operators.profiling import TAIL_PERCENTS, estimate_distinct_counts
from tallywheel.plans import audits, survival
from tests.support import collect_sorted_rows, run_statement

parametrize_folders = pytest.mark.parametrize(
    "folder", ["medium_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@parametrize_folders
def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = collect_sorted_rows(run_statement(folder, "exact_distinct_counts"))
    expected = [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact]
    assert collect_sorted_rows(audits.approx_distinct_counts(spark, folder)) == expected


def test_distinct_estimate_is_unaffected_by_duplicates_and_repartitioning(spark):
    base_df = spark.range(200_000, numPartitions=1)
    original, duplicated = (
        estimate_distinct_counts(df).first()
        for df in (base_df, base_df.union(base_df).repartition(7))
    )
    assert (duplicated.value_count, duplicated.distinct_estimate) == (
        2 * original.value_count,
        original.distinct_estimate,
    )


@parametrize_folders
def test_approx_roc_auc_is_within_tolerance(spark, folder):
    exact = collect_sorted_rows(run_statement(folder, "survival_roc_auc"))
    expected = [
        (*row[:3], pytest.approx(row[3], abs=0.002, nan_ok=True)) for row in exact
    ]
    assert collect_sorted_rows(survival.approx_roc_auc(spark, folder)) == expected
