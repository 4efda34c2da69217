from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallywheel.llm import jobs
from tallywheel.llm.mix_schedule import (
    SamplingSchedule,
    allocate_capped_budget,
    permute_indices,
)
from tallywheel.llm.mixing import MixtureConfig, sample_mixture
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import collect_sorted_rows, settings

MIXTURE = MixtureConfig(
    {"big": 1, "small": 5, None: 1}, budget=0.8, block_size=16, blocks_per_shard=4
)


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents in which each token encodes its document ID and position."""
    sizes_by_source = {
        "big": [3000, *range(40)],
        "small": [7, 30, 2],
        None: [200, 333, 700],
        "unweighted": [50],
    }
    sources, lengths = zip(
        *((source, size) for source, sizes in sizes_by_source.items() for size in sizes)
    )
    texts = [
        "  ".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(lengths)
    ]
    return with_conflicting_columns(
        documents(spark, texts, sources=sources), "size", "epoch", "spans"
    )


def test_redistributes_excess_budget_from_capped_sources():
    assert allocate_capped_budget([10, 100, 1000, 0, 50], [5, 2, 1, 3, 0], 1000, 2) == [
        20,
        200,
        780,
        0,
        0,
    ]
    assert allocate_capped_budget([100, 100], [3, 1], 100, 2) == [75, 25]
    assert allocate_capped_budget([1, 2], [1, 1], 100, 2) == [2, 4]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_yields_valid_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or np.mean(first == second) < 0.3


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    schedule = SamplingSchedule(
        np.array([50_003, 90_000, 0]), np.array([75_001, 25_000, 0]), 10, 100, seed=0
    )
    slots = pa.Table.from_batches(map(schedule.slots, range(schedule.runs))).to_pandas()
    assert slots.groupby("source_no").block_tokens.sum().tolist() == [75_001, 25_000]
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert all(
        sorted(shard) == list(range(len(shard)))
        for _, shard in slots.groupby("shard").slot
    )
    counts_per_shard = slots.groupby("shard").source_no.sum()
    assert counts_per_shard.std() == pytest.approx((100 * 0.25 * 0.75) ** 0.5, rel=0.25)


def test_blocks_passages_and_usage_are_consistent(docs, many_partitions):
    mix = sample_mixture(docs, MIXTURE)
    blocks = mix.blocks(docs).collect()
    passages_df = mix.passages(docs)
    usage = mix.usage().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert max(token_counts.values()) == 2
    assert passages_df.columns == docs.columns
    assert token_counts == Counter(
        word for row in passages_df.collect() for word in words(row.text)
    )
    assert Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    ) == +Counter({r[0]: r.taken for r in usage})

    tokens_per_source = Counter(block.source for block in blocks for _ in block.tokens)
    assert (
        tokens_per_source
        == {row.source: round(row.target) for row in usage}
        == {"small": 78, "big": 1982, None: 1982}
    )
    assert max(len(block.tokens) for block in blocks) == 16
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if len(b.tokens) < 16).values())
        == 1
    )


def test_mixture_depends_only_on_distinct_rows_and_seed(spark, docs):
    def collect_spans(df, config):
        return collect_sorted_rows(
            sample_mixture(df, config).spans.select(
                "shard", "slot", "identity.doc_id", "first_token"
            )
        )

    baseline = collect_spans(docs, MIXTURE)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_spans(docs.union(docs).repartition(5), MIXTURE) == baseline
    assert collect_spans(docs, replace(MIXTURE, seed=1)) != baseline


def test_single_epoch_returns_edge_case_rows_containing_words(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * 8)
    passages = (
        sample_mixture(docs, MixtureConfig({"web": 1}, block_size=2))
        .passages(docs)
        .collect()
    )
    assert sorted(row.text for row in passages) == sorted(
        filter(words, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_reports_zero_usage(spark, texts):
    docs = documents(spark, texts)
    usage = sample_mixture(docs, jobs.build_default_mixture(docs)).usage().collect()
    assert [row[1:5] for row in usage] == [(0, 0, 0, 0)] * len(texts)


def test_job_meets_token_target_for_each_source(spark, medium_dir):
    rows = jobs.mix_sources(spark, medium_dir).collect()
    input_rows = jobs.read_table(spark, medium_dir, "documents").collect()
    assert {row.doc_id: row.size for row in rows} == {
        row.doc_id: len(words(row.text)) for row in input_rows
    }
    assert all(row.taken <= 2 * row.size for row in rows)
    tokens_per_source = defaultdict(int)
    for row in rows:
        tokens_per_source[row.source, row.target] += row.taken
    assert all(
        total == round(target) for (_, target), total in tokens_per_source.items()
    )
    assert sum(target for _, target in tokens_per_source) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
