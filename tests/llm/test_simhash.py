import numpy as np
import pytest
import xxhash

from tallywheel.llm import jobs
from tallywheel.llm.components import connected_components
from tallywheel.llm.gray_index import GrayIndex
from tallywheel.llm.gray_tree import GrayTree
from tallywheel.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_components,
    simhash,
)
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    least_reachable,
    prose,
    with_conflicting_columns,
    words,
)


def plain_simhash(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, 1 if tokens else 0))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def make_clustered_fingerprints(seed):
    """Generate distinct fingerprints with one large cluster, many small clusters and boundary values."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.integers(0, 2**64, 120, np.uint64), [500] + [5] * 119)
    flip_masks = (
        np.packbits(rng.random((len(centres), 64)) < 0.05, axis=1)
        .view(np.uint64)
        .ravel()
    )
    return np.unique(
        np.append(centres ^ flip_masks, np.array([0, 15, 2**63, 2**64 - 1], np.uint64))
    )


def test_simhash_matches_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d É",
        "a B c D é",
        "x y z w x y z w",
        prose(1, 70_000),
    ]
    actual = [
        value % 2**64 for value, in documents(spark, texts).select(simhash()).collect()
    ]
    assert actual == list(map(plain_simhash, texts))


def test_tree_search_matches_brute_force():
    fingerprints = make_clustered_fingerprints(0)
    actual = [
        pair
        for batch in GrayTree(fingerprints).search(fingerprints, 4, np.uint64(0))
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(map(tuple, brute_force_near_pairs(fingerprints, 4)))


@pytest.mark.parametrize(
    "index",
    [GrayIndex(4), GrayIndex(4, page_size=16), GrayIndex(6, 1, 50), GrayIndex(0, 1)],
)
def test_index_components_match_brute_force(spark, many_partitions, index):
    fingerprints = make_clustered_fingerprints(1)
    signed = fingerprints.view(np.int64)
    edges = index.links(
        create_small_df(
            spark, [(value,) for value in signed.tolist()], "fingerprint long"
        )
    ).collect()
    expected = signed[brute_force_near_pairs(fingerprints, index.max_distance)].tolist()
    assert least_reachable(signed.tolist(), edges) == least_reachable(
        signed.tolist(), expected
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((n, 1000) for n in range(1001, 1300)),
        (1000, 1001),
        (-5, -5),
    ]
    assignments = connected_components(
        create_small_df(spark, edges, "left long, right long")
    ).collect()
    groups = {
        label: sorted(node for node, component in assignments if component == label)
        for _, label in assignments
    }
    assert sorted(groups.values()) == [list(range(61)), list(range(1000, 1300))]


def test_job_matches_brute_force(spark, medium_dir):
    docs = sorted(jobs.read_table(spark, medium_dir, "documents").collect())
    ids = np.array([row.doc_id for row in docs])
    fingerprints = [plain_simhash(row.text) for row in docs]
    component_by_id = least_reachable(
        ids.tolist(),
        ids[brute_force_near_pairs(np.array(fingerprints, np.uint64), 4)].tolist(),
    )
    expected = [
        (doc_id, f"{value:016x}", component_by_id[doc_id])
        for doc_id, value in zip(ids.tolist(), fingerprints)
    ]
    assert sorted(jobs.simhash_components(spark, medium_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_component(spark, many_partitions):
    long_text = prose(0, 3000)
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (7, None),
        (6, ""),
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(1) + " "),
    ]
    rows += [
        (1, prose(2)),
        (None, prose(3)),
        (None, prose(4)),
        *((n, prose(4)) for n in range(100, 400)),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "component"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0, row.text.strip()) for row in deduplicated_df.collect()
    ) == sorted(
        [
            (4, long_text + " more"),
            (6, ""),
            (1, prose(1)),
            (1, prose(2)),
            (0, prose(3)),
            (100, prose(4)),
        ]
    )


def test_empty_input_produces_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
