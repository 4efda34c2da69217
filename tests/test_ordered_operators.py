"""Test that operators spanning block boundaries match reference results computed on a sorted Python list."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywheel.operators import metrics, profiling, quality
from tallywheel.operators.frames import replicate_rows, create_small_df
from tallywheel.operators.lags import BLOCK_LENGTH, with_clock_lags, with_row_lags
from tallywheel.operators.ordering import with_position, with_running_totals
from tallywheel.operators.splits import with_chronological_split, with_stratified_split
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_follow_mixed_sort_order_with_nulls_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.randrange(400)) for _ in range(3000)
    ]
    numbered_df = with_position(
        create_small_df(spark, rows, "a int, b int"), ["a", F.desc("b")]
    )
    expected = sorted(rows, key=lambda row: (row[0] or 0, -row[1]))
    assert collect_sorted_rows(numbered_df.select("row_no", "a", "b")) == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_running_totals_reset_per_group_with_skewed_keys(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 12 + ["a", "z", None]), step, rng.randrange(-3, 9))
        for step in range(3000)
    ]
    totals, running_totals = Counter(), []
    for group, _, weight in rows:
        totals[group] += weight
        running_totals.append(totals[group])

    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "g string, step int, w int"
    )
    totals_df = with_running_totals(df, ["g"], ["step"], ["w"]).select(
        "step", "running_w", "total_w"
    )
    assert collect_sorted_rows(totals_df) == [
        (step, running_totals[step], totals[group]) for group, step, _ in rows
    ]


def test_row_lags_cross_block_boundaries(spark):
    size = 3 * BLOCK_LENGTH + 5
    long_lag = BLOCK_LENGTH + 100
    series_df = spark.range(1, size + 1).selectExpr("id", "id * 7 AS value")
    for lags in ({"near": 1, "far": 168}, {"near": 1, "far": long_lag}):
        expected = [
            (n, n * 7, *((n - k) * 7 if n > k else None for k in lags.values()))
            for n in range(1, size + 1)
        ]
        assert (
            collect_sorted_rows(with_row_lags(series_df, "value", lags, "id"))
            == expected
        )


def test_clock_lags_are_null_for_missing_hours(spark):
    rng = random.Random(3)
    counts = {
        datetime(1969, 10, 1) + timedelta(hours=h): h
        for h in range(3 * BLOCK_LENGTH)
        if rng.random() < 0.7
    }
    hourly_df = create_small_df(
        spark, list(counts.items()), "datetime timestamp_ntz, n int"
    )
    expected = [
        (time, n, *(counts.get(time - timedelta(hours=k)) for k in (1, 168)))
        for time, n in counts.items()
    ]
    assert (
        collect_sorted_rows(
            with_clock_lags(hourly_df, "n", {"hour_ago": 1, "week_ago": 168})
        )
        == expected
    )


def test_replicate_rows_distributes_large_counts_across_tasks(spark):
    counts_df = create_small_df(
        spark, [("big", 1001), ("one", 1), ("none", 0)], "name string, copies bigint"
    )
    replicated_df = replicate_rows(counts_df, "copies", "copy_no", per_task=25)
    assert collect_sorted_rows(replicated_df) == [
        *(("big", n) for n in range(1, 1002)),
        ("one", 1),
    ]
    assert (
        max(
            row["count"]
            for row in replicated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 400
    )


def test_check_order_detects_violations_with_sparse_ids(spark):
    rng = random.Random(4)
    ids = {
        sign * rng.getrandbits(bits)
        for bits in (8, 17, 20, 33, 49, 63)
        for sign in (1, -1)
        for _ in range(80)
    }
    rows = [(row_id, rng.randrange(5)) for row_id in sorted(ids)]
    violation_count = sum(
        current < previous for (_, previous), (_, current) in pairwise(rows)
    )
    df = create_small_df(
        spark, [*rows, *rows[::3], (2**40, None)], "id bigint, value int"
    )
    assert collect_sorted_rows(quality.check_order(df, "id", "value")) == [
        (len(rows), violation_count, False)
    ]


def test_large_duplicate_group_is_numbered_by_id(spark):
    rows = [(row_id, None if row_id % 3 else row_id % 500) for row_id in range(2000)]
    ids_by_key = defaultdict(list)
    for row_id, key in rows:
        ids_by_key[key].append(row_id)
    expected = sorted(
        (row_id, n, ids[0])
        for ids in ids_by_key.values()
        for n, row_id in enumerate(ids[1:], 2)
    )

    duplicates_df = quality.find_duplicates_with_new_id(
        create_small_df(spark, rows * 2, "id bigint, key int"), ["key"], "id"
    )
    assert collect_sorted_rows(duplicates_df.drop("key")) == expected


def test_check_series_detects_each_violation_type(spark):
    rows = [(1, 10, 1), (2, 12, -1), (3, 11, 0), (4, 11, 5), (5, 11, -2), (6, 13, -3)]
    checks_df = quality.check_series(
        create_small_df(spark, rows, "row_no bigint, t int, n int"), "t", "n"
    )
    assert collect_sorted_rows(checks_df) == [
        ("non_negative", 6, 3, False),
        ("sorted", 6, 1, False),
        ("unique_hours", 6, 2, False),
    ]


def test_percentiles_are_exact_with_many_ties_and_large_offset(spark):
    rng = np.random.default_rng(5)
    tied = np.where(rng.random(2001) < 0.4, 0.0, rng.lognormal(size=2001))
    offset = 1e9 + rng.random(2001)
    df = create_small_df(
        spark, list(zip(tied, offset)), "tied double, `1st.offset` double"
    )
    stats_by_column = {
        row[0]: row[3:]
        for row in collect_sorted_rows(
            profiling.describe(df, df.columns, [1, 37, 50, 99])
        )
    }
    for name, values in (("tied", tied), ("1st.offset", offset)):
        expected = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 1, 37, 50, 99, 100]),
        ]
        assert stats_by_column[name] == pytest.approx(expected, rel=1e-9)


def test_roc_auc_matches_pairwise_concordance(spark):
    rng = np.random.default_rng(6)
    label = rng.integers(0, 2, 900)
    score = np.round(rng.normal(label * 0.6), 1)
    pairwise_diffs = score[label == 1][:, None] - score[label == 0]
    expected = np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2)

    df = create_small_df(
        spark, list(zip(label.tolist(), score)), "label int, score double"
    )
    assert metrics.roc_auc(df, "label", ["score"]).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert metrics.estimate_roc_auc(
        df, "label", ["score"]
    ).first().auc_estimate == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("size", "training"), [(1, 0), (4, 3), (5, 4), (17_211, 13_768)]
)
def test_chronological_split_rounds_training_size_down(spark, size, training):
    split_df = with_chronological_split(spark.range(1, size + 1).toDF("row_no"))
    assert [split for _, split in collect_sorted_rows(split_df)] == [
        "train"
    ] * training + ["test"] * (size - training)


def test_stratified_split_is_exact_unbiased_and_deterministic(spark):
    rng = random.Random(7)
    rows = [(0, 0)] * 3000 + [
        (rng.randrange(3), int(rng.random() < 0.4)) for _ in range(5003)
    ]

    def run_split(input_rows, seed):
        return collect_sorted_rows(
            with_stratified_split(
                create_small_df(spark, input_rows, "x int, y int"), "y", seed
            )
        )

    result = run_split(rows, 42)
    assert [row[:2] for row in result] == sorted(rows)
    for label in (0, 1):
        splits = [split for _, y, split in result if y == label]
        assert abs(splits.count("test") - 0.2 * len(splits)) < 1
    for distinct_row, size in Counter(rows).items():
        assert 0.13 < result.count((*distinct_row, "test")) / size < 0.27
    assert run_split(rng.sample(rows, len(rows)), 42) == result
    assert run_split(rows, 43) != result
