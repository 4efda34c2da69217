from collections import Counter

import pytest

import corpus_pipeline
from tallywheel.operators.frames import create_small_df
from tallywheel.sources.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)


def write_corpus(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output_dir):
    clean_texts = [*map(prose, range(59)), prose(59, 5000)]
    # Synthetic low-quality text that passes the rule filters and is only caught by the classifier.
    uppercase_texts = [prose(seed).upper() for seed in range(100, 120)]
    texts = [
        *clean_texts,
        *uppercase_texts,
        clean_texts[0],
        clean_texts[59] + " more",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark, texts, langs=["en", None] * 45, sources=["a", "b", None] * 30
    )
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id = 1")),
        "kept",
        "score",
        "fingerprint",
        "size",
        "token_ids",
    )
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(n, int(n < 60)) for n in range(0, 80, 2)]
    )

    tokenized = corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    stage_dfs = [
        Workspace(spark, output_dir).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    rule_filtered, classified, deduplicated, mixed = (df.collect() for df in stage_dfs)
    assert sorted(row.doc_id for row in rule_filtered) == sorted([1, *range(82)])
    assert sorted(row.doc_id for row in classified) == sorted([1, *range(60), 80, 81])
    assert sorted(row.doc_id for row in deduplicated) == list(range(60))
    assert sum(len(words(row.text)) for row in mixed) == pytest.approx(
        1.5 * (59 * 120 + 5000), abs=2
    )
    assert all(row.n_chars == len(row.text) and row.size == "mine" for row in mixed)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in tokenized)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    texts = [None, "", prose(2), prose(2), prose(2), prose(4, 20_000), prose(5)]
    ids = [0, 1, 2, 2, 3, 4, None]
    groups = [None, "a", None, None, None, "a", "a"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, groups, groups),
        "document",
        "kept",
        "score",
        "component",
        "epoch",
    )
    corpus_dir = write_corpus(spark, tmp_path, docs, [])
    results = [stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    rule_filtered, classified, deduplicated, mixed, tokenized = (
        result.collect() for result in results
    )
    for rows, expected in [
        (rule_filtered, ids[2:]),
        (classified, ids),
        (deduplicated, [0, 2, 4, None]),
        (tokenized, ids),
    ]:
        assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert Counter(row.doc_id for row in mixed if row.source is None) == {2: 2, 3: 2}
    assert {row.doc_id for row in mixed} == {2, 3, 4, None}
    assert sum(len(words(row.text)) for row in mixed) == 1.5 * (3 * 120 + 20_000)
    assert sorted(row.doc_id for row in tokenized if not row.token_ids) == [0, 1]
    assert all(
        row.document == row.score == row.epoch == "mine"
        for row in rule_filtered + classified + deduplicated + mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )
