from itertools import combinations

from pyspark.sql import functions as F

from tallywheel.llm import edit_duplicates
from tallywheel.llm.levenshtein import edit_distance
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import prose
from tests.support import collect_sorted_rows


def make_dense_candidate_pairs(spark, n_texts):
    """Build all candidate pairs for `n_texts` texts, with each pair appearing in two buckets."""
    pairs_df = (
        spark.range(n_texts)
        .toDF("left")
        .join(spark.range(n_texts).toDF("right"), F.expr("left < right"))
    )
    return pairs_df.selectExpr(
        "*",
        "2000 AS length",
        f"{n_texts}L AS bucket_size",
        "explode(array(-7L, 9L)) AS bucket",
    )


def test_large_bucket_is_split_into_batches_that_reuse_texts(spark):
    batched = collect_sorted_rows(
        edit_duplicates._batch_candidate_pairs(
            make_dense_candidate_pairs(spark, 300), pivots_per_bucket=1024
        )
    )
    assert sorted(row[1:] for row in batched) == list(combinations(range(300), 2))
    assert len({batch for batch, _, _ in batched}) > 4
    assert (
        len({(batch, node) for batch, *pair in batched for node in pair})
        < len(batched) / 10
    )


def test_batched_verification_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edit_duplicates, "TILE_SIDE", 4)
    # Synthetic texts with a shared prefix and suffixes of increasing length.
    texts = [prose(0, 30) + prose(seed, seed) for seed in range(1, 21)]
    expected_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if 1 - edit_distance(left, right) / max(len(left), len(right)) >= 0.8
    ]
    pairs_df = edit_duplicates._batch_candidate_pairs(
        make_dense_candidate_pairs(spark, len(texts)), pivots_per_bucket=64
    )
    texts_df = create_small_df(spark, list(enumerate(texts)), "node long, text string")
    assert 0 < len(expected_pairs) < pairs_df.count()
    assert (
        collect_sorted_rows(
            edit_duplicates._filter_similar_pairs(pairs_df, texts_df, 0.8)
        )
        == expected_pairs
    )
