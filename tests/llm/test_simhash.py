from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from portledger.llm import queries
from portledger.llm.simhash import find_close_fingerprint_pairs, drop_near_duplicates
from portledger.llm.vantage_tree import ALL_BITS, HammingMetric, VantagePointTree
from tests.llm.corpora import connected_components, read_rows
from tests.support import assert_rows_equal, frame, sample_dir


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_close_pairs(points: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.triu(
            np.bitwise_count((points[:, None] ^ points).view(np.uint64))
            <= max_distance,
            1,
        )
    )


def brute_force_simhash(rows: list[tuple]) -> tuple[list[tuple], list[set[int]]]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = connected_components(
        len(rows), find_close_pairs(np.array(fingerprints, np.uint64), 3)
    )
    min_doc_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], f"{bits:016x}", min_doc_id)
        for row, bits, min_doc_id in zip(rows, fingerprints, min_doc_ids)
    ], groups


def test_groups_match_brute_force(spark, odd_corpus):
    for data_dir in (sample_dir("sf0.01"), odd_corpus):
        expected, _ = brute_force_simhash(read_rows(data_dir, "documents"))
        assert_rows_equal(
            queries.simhash_groups(spark, data_dir).drop("kept"), expected
        )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_finds_each_pair_exactly_once_across_small_shards(spark, distance):
    rng = random.Random(distance)
    random_points = [rng.getrandbits(64) for _ in range(1500)]
    neighbors = [
        point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for point in random_points
    ]
    shared_prefix_cluster = [random_points[0] ^ rng.getrandbits(13) for _ in range(500)]
    chain = [2**length - 1 for length in range(65)]
    points = np.unique(
        np.array(
            random_points + neighbors + shared_prefix_cluster + chain, np.uint64
        ).view(np.int64)
    )
    points_df = frame(spark, "point bigint", zip(points.tolist())).repartition(3)
    expected = find_close_pairs(points, distance)
    assert_rows_equal(
        find_close_fingerprint_pairs(points_df, distance, shard_size=400),
        points[expected].tolist(),
    )

    forest_edges = np.searchsorted(
        points,
        find_close_fingerprint_pairs(
            points_df, distance, 400, only_forest=True
        ).collect(),
    )
    assert connected_components(len(points), forest_edges) == connected_components(
        len(points), expected
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64))
    tree = VantagePointTree(
        points, [HammingMetric(2**32 - 1, 1), HammingMetric(ALL_BITS, 3)], leaf_size=64
    )
    num_comparisons = sum(
        len(leaf_queries) * len(tree.leaves[leaf])
        for leaf, leaf_queries, _ in tree.visits(points, at_home=True)
    )
    assert num_comparisons < 0.01 * len(points) ** 2


def test_deduplication_keeps_one_unmodified_row_per_group(odd_docs, odd_rows):
    expected, groups = brute_force_simhash(odd_rows)
    deduped_rows = drop_near_duplicates(odd_docs).collect()
    assert_rows_equal(
        [row[:1] for row in deduped_rows],
        {min(group): row[2:] for row, group in zip(expected, groups)}.values(),
    )
    assert set(deduped_rows) <= set(odd_docs.collect())
