import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallywheel.llm import edit_limits, jobs
from tallywheel.llm.edit_anchors import AnchorBands
from tallywheel.llm.edit_duplicates import MIN_SIMILARITY, cluster_near_duplicates
from tallywheel.llm.levenshtein import edit_distance
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, least_reachable, prose


def edit_similarity(left, right):
    return 1 - edit_distance(left, right) / max(len(left), len(right), 1)


def corrupt_text(text, edit_fraction, run_length, seed):
    """Return a synthetic near-duplicate of `text` by inserting, deleting or replacing runs of characters."""
    rng = random.Random(seed)
    chunks = [text[i : i + run_length] for i in range(0, len(text), run_length)]
    for i in rng.sample(
        range(len(chunks)), int(edit_fraction * len(text) / run_length)
    ):
        chunks[i] = rng.choice([chunks[i] + "Q" * run_length, "", "Z" * run_length])
    return "".join(chunks)


def test_job_finds_near_duplicates_with_high_recall(spark, small_dir):
    texts = {
        row.doc_id: row.text or ""
        for row in jobs.read_table(spark, small_dir, "documents").collect()
    }
    char_counts = {doc_id: Counter(text) for doc_id, text in texts.items()}
    # Each character of the longer text missing from the shorter costs an edit; this lower bound prunes most pairs.
    expected_pairs = [
        (a, b)
        for a, b in combinations(
            sorted(texts, key=lambda doc_id: len(texts[doc_id])), 2
        )
        if (char_counts[b] - char_counts[a]).total()
        <= (1 - MIN_SIMILARITY) * len(texts[b]) + 1
        and MIN_SIMILARITY <= edit_similarity(texts[a], texts[b]) < 1
    ]
    cluster_ids = {
        row.doc_id: row.class_id
        for row in jobs.edit_near_duplicates(spark, small_dir).collect()
    }
    assert (
        expected_pairs
        and np.mean([cluster_ids[a] == cluster_ids[b] for a, b in expected_pairs])
        >= 0.9
    )


def test_clusters_match_brute_force_for_long_shifted_and_short_texts(spark):
    texts = [
        prose(0, 3000),
        corrupt_text(prose(0, 3000), 0.15, 5, 0),
        prose(1, 400),
        prose(2, 60) + prose(1, 400),
    ]
    texts += [
        prose(3),
        prose(3)[:400] + prose(4, 60),
        "tally",
        "tolly",
        "jelly",
        *EDGE_CASE_TEXTS,
    ]
    pairs = combinations(enumerate(text or "" for text in texts), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if edit_similarity(left, right) >= MIN_SIMILARITY
    ]
    rows = cluster_near_duplicates(documents(spark, texts)).collect()
    assert len(edges) == 4
    assert {row.doc_id: row.class_id for row in rows} == least_reachable(
        range(len(texts)), edges
    )


@pytest.mark.parametrize("length", [30, 256, 1024, 20_000])
@pytest.mark.parametrize(
    "threshold, run", [(0.95, 1), (0.8, 5), (0.7, 5), (0.5, 5), (0.1, 1)]
)
def test_band_recall_is_high_at_each_threshold(threshold, run, length):
    bands = AnchorBands.for_similarity(threshold)
    texts = [prose(seed, length // 4)[:length] for seed in range(100)]
    corrupted = [
        corrupt_text(text, 1 - threshold, run, seed) for seed, text in enumerate(texts)
    ]
    assert (
        np.mean(
            [
                np.isin(bands.buckets_of(a), bands.buckets_of(b)).any()
                for a, b in zip(texts, corrupted)
            ]
        )
        >= 0.9
    )


def test_unrelated_texts_share_no_band():
    bands = AnchorBands.for_similarity(MIN_SIMILARITY)
    buckets = np.concatenate(
        [bands.buckets_of(prose(seed, 400)) for seed in range(200)]
    )
    assert len(np.unique(buckets)) == len(buckets)


@pytest.mark.parametrize(
    "alphabet",
    ["a\x00", "abcdefgh😀", "".join(map(chr, range(0x4E00, 0x9000)))],
    ids=len,
)
def test_within_edit_distance_is_exact_at_boundary(alphabet):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 5, 63, 64, 65, 128, 300, 900] * 30
    ]
    edited = [
        (text, corrupt_text(text, rng.random() / 3, rng.choice([1, 5, 70]), 0))
        for text in texts
    ]
    rotated = [
        (text, text[offset:] + text[:offset]) for text in texts for offset in (-70, 70)
    ]
    truncated = [(text, text[rng.randrange(200) :]) for text in texts]
    for pairs in (
        edited,
        rotated,
        truncated,
        list(zip(texts, texts)),
        list(zip(texts, texts[1:])),
        [],
    ):
        distances = np.array([edit_distance(*pair) for pair in pairs], np.int64)
        assert edit_limits.within_edit_distance(pairs, distances).all()
        assert not edit_limits.within_edit_distance(pairs, distances - 1).any()
        assert list(
            edit_limits.within_edit_distance(pairs, np.full(len(pairs), 40))
        ) == list(distances <= 40)
