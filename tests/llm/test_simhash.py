from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cartferry.llm import jobs, vantage_tree
from cartferry.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from cartferry.llm.vantage_tree import NeighbourIndex, VantageTree, hamming_distance
from tests.helpers import (
    collect_multiset,
    create_df,
    max_partition_fraction,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    prose,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints: list[int]) -> list[int]:
    points = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = hamming_distance(points[:, None], points) <= 2
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate and deduplicate fingerprints, drawing a third from one dense cluster and the rest from small ones."""
    rng = np.random.default_rng(count)
    points = rng.choice(rng.integers(-(2**63), 2**63, count // 4), count)
    points[: count // 3] = points[0]
    for _ in range(3):
        points ^= rng.integers(2, size=count) << rng.integers(64, size=count)
    return np.unique(points)


def brute_force_pairs(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    left, right = np.nonzero(
        np.triu(hamming_distance(points[:, None], points) <= max_distance, 1)
    )
    return sorted(zip(points[left].tolist(), points[right].tolist()))


def test_groups_match_brute_force_connected_components(
    spark, make_corpus, sample_texts
):
    truncated_texts = [prose(1, 1500)[offset:] for offset in range(0, 1500, 15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *truncated_texts[::-1],
        "a b c d",
        "A  B\nC d",
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(fingerprints)
    assert any(
        (fingerprint ^ fingerprints[component_id]).bit_count() > 2
        for fingerprint, component_id in zip(fingerprints, components)
    )
    groups_df = jobs.simhash_groups(
        spark, make_corpus(documents=make_document_rows(texts))
    )
    assert collect_sorted_rows(groups_df) == list(
        zip(range(len(texts)), (f"{value:016x}" for value in fingerprints), components)
    )


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_no_pairs_are_missed_or_duplicated_at_shard_boundaries(spark, max_distance):
    points = make_clustered_fingerprints(3000)
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, "fingerprint long", zip(points.tolist())),
        max_distance,
        shard_size=100,
    )
    assert sorted(
        tuple(sorted(pair)) for pair in pairs_df.collect()
    ) == brute_force_pairs(points, max_distance)


def test_search_with_small_frontier_matches_brute_force(monkeypatch):
    monkeypatch.setattr(vantage_tree, "MAX_FRONTIER", 40)
    points = make_clustered_fingerprints(600)
    pair_batches = (
        zip(left.tolist(), right.tolist())
        for left, right in NeighbourIndex(points, 2).neighbours(points)
    )
    assert sorted(
        (a, b) for batch in pair_batches for a, b in batch if a < b
    ) == brute_force_pairs(points, 2)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    tree = VantageTree.fit(points, depth=10, max_distance=2)
    assert sum(
        len(leaves) for _, leaves in tree.reach(points, 2)
    ) < 0.04 * tree.leaves * len(points)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows)
    assert collect_multiset(drop_near_duplicates(docs_df)) == {
        (None, text_c): 1,
        (5, text_a): 1,
        (5, text_b): 1,
    }
    expected = [(None, None), (None, None), (None, 5), (5, 5), (5, 5), (5, 5), (9, 5)]
    assert (
        collect_sorted_rows(group_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )


def test_large_duplicate_group_does_not_skew_partitions(spark_at_scale):
    groups_df = group_near_duplicates(
        create_documents_df(
            spark_at_scale, ["the same words"] * 900 + list(map(prose, range(100)))
        )
    )
    assert groups_df.filter("component_id = 0").count() == 900
    assert max_partition_fraction(groups_df) < 0.6
