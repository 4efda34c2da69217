import numpy as np
import pytest

from tallywheel.llm import jobs, quantile_sketch
from tallywheel.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityPolicy,
    evaluate_rules,
    filter_passing_documents,
    with_statistics,
)
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows

# Counts per text: words, word characters, symbols, lines, duplicate lines and words in repeated n-grams.
EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0, 0),
    "": (0, 0, 0, 0, 0, 0),
    " \n \n": (0, 0, 0, 0, 0, 0),
    "é😀 <b>\u00a0&": (2, 7, 3, 1, 0, 0),
    "a a a": (3, 3, 0, 1, 0, 0),
    "a a a a": (4, 4, 0, 1, 0, 4),
    "a b c x a b c A b c": (10, 10, 0, 1, 0, 6),
    "a\nb\na\na \n\na\r\na": (6, 6, 0, 6, 2, 4),
    "go on " * 50_000 + "end": (100_001, 200_003, 0, 1, 0, 100_000),
}


def test_statistics_match_expected_counts(spark):
    stats_df = with_statistics(
        with_conflicting_columns(
            documents(spark, list(EXPECTED_COUNTS)), "words", "n_words"
        )
    )
    assert {
        row[0]: row[1:] for row in stats_df.select("text", *STATISTIC_COLUMNS).collect()
    } == EXPECTED_COUNTS
    assert stats_df.first().words == "mine"


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    df = create_small_df(
        spark,
        [(n % 3, value) for n, value in enumerate(values)],
        "part int, value double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["part"], "value"), []
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, [], "value")
    )
    count, *estimates = quantile_sketch.quantiles(
        merged_df, [], {"low": 0.05, "middle": 0.5, "top": 1.0}
    ).first()
    assert count == 1000
    assert estimates == pytest.approx(
        np.quantile(values, [0.05, 0.5, 1], method="inverted_cdf"), rel=0.0101
    )


def test_thresholds_are_fitted_per_group_with_fallback_for_small_groups(
    spark, many_partitions
):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", "* ", 60)

    groups = {
        ("en", "news"): [*map(prose, range(120)), make_symbol_heavy_text(0)],
        ("en", None): [*map(make_symbol_heavy_text, range(20))],
        ("en", "tiny"): [
            make_symbol_heavy_text(1),
            make_symbol_heavy_text(2),
            prose(1),
        ],
        (None, None): [make_symbol_heavy_text(3)],
    }
    texts, langs, sources = zip(
        *((text, *group) for group, texts in groups.items() for text in texts)
    )
    stats_df = with_statistics(documents(spark, texts, langs=langs, sources=sources))
    rejected = (
        evaluate_rules(stats_df, QualityPolicy(min_documents=20))
        .filter("NOT kept")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.source, row.failed_rules) for row in rejected] == [
        (source, ["symbols"]) for source in ("news", "tiny", "tiny", None)
    ]


def test_filter_preserves_passing_rows_including_duplicates(spark):
    clean_texts = [prose(1), prose(1), prose(2), prose(3, 20_000)]
    docs = with_conflicting_columns(
        documents(spark, clean_texts + EDGE_CASE_TEXTS, ids=[1, 1, None, 3, *range(8)]),
        "kept",
        "document",
    )
    filtered_df = filter_passing_documents(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter(docs.text.isin(clean_texts))
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_handles_no_usable_documents_for_fitting_thresholds(spark, texts):
    assert [
        row.kept
        for row in evaluate_rules(with_statistics(documents(spark, texts))).collect()
    ] == [False] * len(texts)


def test_job_matches_reference_sql_and_quality_labels(spark, medium_dir):
    evaluated_df = jobs.apply_quality_rules(spark, medium_dir)
    assert_same_table(
        evaluated_df.drop("kept", "failed_rules"),
        run_statement(medium_dir, "text_statistics"),
    )
    labelled = (
        evaluated_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in labelled if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in labelled if row.quality == 0]) < 0.05


def test_statistics_plan_has_no_python_udfs_and_splits_text_once(spark, small_dir):
    stats_df = with_statistics(jobs.read_table(spark, small_dir, "documents"))
    plan = stats_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan
    assert plan.count("sort_array(") == 1
