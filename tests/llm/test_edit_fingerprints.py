import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallywheel.llm import jobs
from tallywheel.llm.arrays import splitmix64
from tallywheel.llm.edit_duplicates import (
    compare_text_pairs,
    cluster_near_duplicates,
    with_fingerprint,
)
from tallywheel.llm.edit_embedding import EditEmbedding
from tallywheel.llm.levenshtein import edit_distance
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    least_reachable,
    prose,
    with_conflicting_columns,
)

EMBEDDING = EditEmbedding()


def embed(texts):
    return EMBEDDING.embed(pa.array(texts, pa.string())).to_pylist()


def apply_random_edits(text, n_edits, seed):
    """Return a copy of `text` corrupted with random insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "Q"), (1, ""), (1, "Z")]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def agreement(left, right):
    return np.array(list(left)) == np.array(list(right))


def shared_bands(left, right):
    return (
        agreement(left, right).reshape(-1, EMBEDDING.samples_per_band).all(axis=1).sum()
    )


@given(st.text("ab😀", max_size=40), st.text("ab😀", max_size=40))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    assert edit_distance(left, right) == row[-1]


def reference_embedding(text, embedding):
    raw = np.random.PCG64(embedding.seed).random_raw(
        (3 * len(text) + 100) * embedding.walks * 4
    )
    random_bits = np.unpackbits(raw.astype("<u8").view(np.uint8)).reshape(
        -1, embedding.walks, 256
    )
    walk_outputs = [[] for _ in range(embedding.walks)]
    for walk, symbols in enumerate(walk_outputs):
        pos = 0
        while pos < len(text):
            symbols.append(ord(text[pos]) % 255 + 1)
            pos += int(random_bits[len(symbols) - 1, walk, symbols[-1]])

    digits = [0] * embedding.samples
    for sample in range(embedding.samples):
        step = 0
        symbols = walk_outputs[sample * embedding.walks // embedding.samples]
        while step < len(symbols):
            key = splitmix64(
                splitmix64(np.array([embedding.seed])) + np.uint64(step << 16 | sample)
            )
            digits[sample] = int(splitmix64(key + np.uint64(symbols[step]))[0]) % 16
            step = ((step + 1) << 64) // (int(splitmix64(key)[0]) + 1)
    return "".join(f"{digit:x}" for digit in digits)


def test_fingerprints_match_reference_embedding():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(3, 2000)[:length] for length in (1, 63, 64, 65, 9000)
    ]
    for embedding in (
        EMBEDDING,
        EditEmbedding(walks=3, bands_per_walk=1, samples_per_band=7, seed=5),
    ):
        assert embedding.embed(pa.array(texts)).to_pylist() == [
            reference_embedding(text, embedding) for text in texts
        ]


def test_fingerprint_is_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1), prose(2, 900)]
    assert embed(texts) == [embed([text])[0] for text in texts]
    assert embed([""]) == ["0" * EMBEDDING.samples]


def test_similarity_decreases_with_edits_and_near_duplicates_share_bands():
    texts = [prose(seed, 450) for seed in range(100)]
    originals = embed(texts)
    edited = [
        embed(
            [apply_random_edits(text, n_edits, seed) for seed, text in enumerate(texts)]
        )
        for n_edits in (1, 10, 100)
    ]
    means = [
        np.mean(list(map(agreement, originals, others)))
        for others in [*edited, originals[::-1]]
    ]
    assert means[0] > 0.95 > means[1] > 0.6 > means[2] > 0.2 > means[3]
    assert (
        np.mean([shared_bands(*pair) > 0 for pair in zip(originals, edited[1])]) >= 0.9
    )
    assert not any(map(shared_bands, originals, originals[::-1]))


def test_suffix_of_long_text_affects_fingerprint():
    text = prose(0, 20_000)
    assert (
        0.8 < agreement(*embed([text, text[:-11_000] + prose(1, 2000)])).mean() < 0.97
    )


def test_pair_comparison_matches_individual_fingerprints(spark):
    pairs = [
        (None, ""),
        (prose(0), prose(0)),
        (prose(0), apply_random_edits(prose(0), 3, 0)),
        (prose(0), prose(1)),
    ] * 2
    pairs_df = with_conflicting_columns(
        create_small_df(spark, pairs, "text string, other string"),
        "both",
        "fingerprint",
    )
    for row in compare_text_pairs(
        with_fingerprint(pairs_df), "text", "other"
    ).collect():
        left, right = embed([row.text or "", row.other])
        assert (
            row.fingerprint,
            row.left_fingerprint,
            row.right_fingerprint,
            row.both,
        ) == (left, left, right, "mine")
        assert (row.likeness, row.shared_bands) == (
            agreement(left, right).mean(),
            shared_bands(left, right),
        )
        distance = edit_distance(row.text or "", row.other) / max(
            len(row.text or ""), len(row.other), 1
        )
        assert row.edit_similarity == (1 - distance if row.shared_bands else None)


def test_clusters_match_brute_force_over_pairs_sharing_a_band(spark):
    # The threshold is so strict that many members of a bucket fail against its first pivot but match each other.
    base_texts = [apply_random_edits(prose(0), 3, seed) for seed in range(4)]
    texts = (
        [apply_random_edits(base, 1, seed) for base in base_texts for seed in range(3)]
        + [prose(1)] * 3
        + [prose(2), "", ""]
    )
    fingerprints = embed(texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shared_bands(fingerprints[a], fingerprints[b])
        and edit_distance(texts[a], texts[b])
        <= 0.004 * max(len(texts[a]), len(texts[b]))
    ]
    docs = with_conflicting_columns(documents(spark, [*texts[:-1], None]), "node")
    rows = cluster_near_duplicates(docs.union(docs), min_similarity=0.996).collect()
    assert len(rows) == 2 * len(texts)
    assert {row.doc_id: row.class_id for row in rows} == least_reachable(
        range(len(texts)), edges
    )
    assert len({row.class_id for row in rows}) == 7


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_assigns_exact_duplicates_to_same_cluster(spark, small_dir):
    clustered_df = jobs.edit_near_duplicates(spark, small_dir).join(
        jobs.read_table(spark, small_dir, "documents"), "doc_id"
    )
    rows = clustered_df.collect()
    assert len({row.class_id for row in rows}) <= len(
        {(row.text, row.class_id) for row in rows}
    )
    assert (
        len({(row.text, row.class_id) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )
