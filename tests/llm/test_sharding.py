import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywheel.llm import jobs
from tallywheel.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows, settings


def collect_shard_assignments(spark, *weight_maps):
    return (
        spark.range(20_000)
        .select(*(rendezvous_shard(F.col("id"), weights) for weights in weight_maps))
        .collect()
    )


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(
        shard for shard, in collect_shard_assignments(spark, {0: 1, 1: 2, 7: 5})
    )
    assert shard_sizes == pytest.approx({0: 2500, 1: 5000, 7: 12_500}, rel=0.06)


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    base_weights = equal_shard_weights(8)
    rows = collect_shard_assignments(
        spark,
        base_weights,
        equal_shard_weights(9),
        {s: w for s, w in base_weights.items() if s != 3},
        base_weights | {5: 2.0},
    )
    assert all(
        after_add in (before, 8)
        and before in (after_remove, 3)
        and after_reweight in (before, 5)
        for before, after_add, after_remove, after_reweight in rows
    )
    assert sum(row[1] == 8 for row in rows) == pytest.approx(20_000 / 9, rel=0.08)


def test_slots_are_contiguous_under_key_skew_and_independent_of_partitioning(
    spark, many_partitions
):
    df = spark.range(900).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    first = assign_shards(df, "key", equal_shard_weights(4)).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        second = assign_shards(
            df.repartition(5), "key", equal_shard_weights(4)
        ).collect()
    assert_contiguous_slots(first)
    assert sorted(first, key=lambda row: row.id) == sorted(
        second, key=lambda row: row.id
    )
    assert len({row.shard for row in first if row.key is None}) == 1


def test_write_preserves_edge_case_rows_duplicates_and_extra_columns(spark, output_dir):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(7)] * 2)
    )
    written_df = write_shards(
        docs.withColumn("Slot", F.lit("old")),
        "doc_id",
        equal_shard_weights(3),
        output_dir,
    )
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    assert_contiguous_slots(written_df.collect())


def test_empty_input_produces_empty_shards(spark, output_dir):
    assert (
        write_shards(
            documents(spark, []), "doc_id", equal_shard_weights(3), output_dir
        ).count()
        == 0
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)


def test_job_reports_size_checksum_and_shard_for_every_document(spark, small_dir):
    rows = jobs.shard_documents(spark, small_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_table(spark, small_dir, "documents").collect()
    }
    assert {row[0]: row[1:3] for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
