from __future__ import annotations

import numpy as np
import pytest

from portledger.llm import queries
from portledger.llm.cosine_links import LinkCounter, classify_by_cosine_bounds
from portledger.llm.embedding_dedup import (
    STEPS_PER_ROUND,
    calibrate_beam_width,
    find_similar_vectors,
    iter_shard_pair_rounds,
)
from portledger.llm.small_world import INITIAL_BEAM_WIDTH, MAX_BEAM_WIDTH, HnswGraph
from tests.llm.corpora import connected_components, write_corpus
from tests.support import assert_rows_equal, frame


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors() -> np.ndarray:
    """Generate isolated vectors, pairs on both sides of the similarity threshold, a dense cluster and a sparse one."""
    normal = np.random.default_rng(0).standard_normal
    base_vectors = normal((1200, 48))
    neighbors = [
        base_vectors[:500] + 0.38 * normal((500, 48)),
        base_vectors[500] + 0.05 * normal((900, 48)),
    ]
    return np.vstack(
        [base_vectors, *neighbors, base_vectors[501] + 0.27 * normal((300, 48))]
    ).astype(np.float32)


@pytest.mark.parametrize("shard_size", [450, 800, 10_000])
def test_recall_against_brute_force_with_no_false_positives(
    spark, tmp_path, shard_size
):
    vectors = make_clustered_vectors()
    data_dir = write_corpus(
        tmp_path,
        embeddings=[
            (vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())
        ],
    )
    embeddings = queries.read_corpus_table(spark, data_dir, "embeddings")
    rows = sorted(
        find_similar_vectors(embeddings, 0.93, shard_size=shard_size).collect()
    )

    unit_vectors = normalize(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    expected = adjacency.sum(axis=1) - 1
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and (expected == 1).sum() > 300
    assert (
        actual.sum() >= 0.98 * expected.sum()
        and np.mean(actual[expected > 0] / expected[expected > 0]) >= 0.98
    )
    components = connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    assert all(
        row.component_id in component for row, component in zip(rows, components)
    )
    assert (
        np.mean(
            [
                row.component_id == min(component)
                for row, component in zip(rows, components)
            ]
        )
        >= 0.99
    )


def test_each_shard_pair_is_scheduled_once_in_bounded_rounds(spark):
    shards = [
        (num_shards, shard)
        for num_shards in (1, 2, 3, 4, 5, 8, 13)
        for shard in range(num_shards)
    ]
    graphs = frame(spark, "shards bigint, shard bigint", shards)
    rounds = [
        pairs_df.select("shards", "shard", "low", "high").collect()
        for pairs_df in iter_shard_pair_rounds(graphs)
    ]
    expected = [
        (num_shards, shard, *sorted([shard, other]))
        for num_shards, shard in shards
        for other in range(num_shards)
    ]
    assert_rows_equal([row for rows in rounds for row in rows], expected)
    assert max(map(len, rounds)) <= 2 * STEPS_PER_ROUND * len(shards)


def test_calibration_widens_beam_for_degraded_graph_and_falls_back_to_exact_scan():
    vectors = normalize(
        np.random.default_rng(1).standard_normal((1500, 48), np.float32)
    )
    graph = HnswGraph.build(vectors, 0.93)
    assert (
        len(graph.layers) == 3
        and calibrate_beam_width(graph, vectors, 0.95) == INITIAL_BEAM_WIDTH
    )
    graph.layers[0][:, 3:] = -1
    for expected_recall in (0.6, 1.0):
        beam_width = calibrate_beam_width(graph, vectors, expected_recall)
        assert (
            beam_width > INITIAL_BEAM_WIDTH
            and graph.recall(vectors[::10], beam_width) >= expected_recall - 0.1
        )
    assert beam_width > MAX_BEAM_WIDTH


@pytest.mark.parametrize("threshold", [0.1, 0.93, 0.999])
@pytest.mark.parametrize("length", [1, 2, 3, 16])
def test_link_counter_over_all_cell_pairs_matches_brute_force(length, threshold):
    rng = np.random.default_rng(length)
    cells = rng.integers(40, size=400) ** 2 // 40
    noise_scales = rng.choice([0, 0.01, 0.1, 0.4, 5], size=(40, 1))
    vectors = normalize(
        rng.standard_normal((8, length))[cells % 8]
        + noise_scales[cells] * rng.normal(size=(400, length))
    )
    cells[:30], duplicate_counts = np.arange(40, 70), rng.integers(1, 2**40, size=400)
    counter = LinkCounter(vectors, duplicate_counts, cells, threshold)
    cell_ids = np.unique(cells)
    counter.verify(cell_ids[np.column_stack(np.triu_indices(len(cell_ids)))])

    adjacency = (vectors @ vectors.T >= threshold) & ~np.eye(400, dtype=bool)
    assert counter.linked.tolist() == (adjacency @ duplicate_counts).tolist()
    assert counter.roots().tolist() == list(
        map(min, connected_components(400, np.argwhere(adjacency).tolist()))
    )


def test_cosine_bounds_resolve_dense_cluster_without_pairwise_comparison():
    normal = np.random.default_rng(0).standard_normal
    cluster = normalize(normal(48) + 0.1 * normal((5000, 48)))
    outliers = normalize(normal((100, 48)))
    is_match, is_uncertain = classify_by_cosine_bounds(
        cluster, np.vstack([cluster, outliers]), 0.93
    )
    assert is_match.tolist() == [True] * 5000 + [False] * 100 and not is_uncertain.any()


def test_handles_edge_case_vectors(spark, tmp_path):
    cases = [
        ((9, [1.0, 0.0], 1), (3, 3)),
        ((9, [1.0, 0.0], 1), (3, 3)),
        ((None, [1e-30, -0.0], 1), (3, 3)),
        ((5, [1.0, 0.3], 1), (4, 3)),
        ((3, [1e30, 0.7e30], 1), (1, 3)),
        ((1, [1.0, 0.0], 2), (0, 1)),
        ((2, [1.0, 0.0, 0.0], 1), (0, 2)),
        ((4, [2.0], 1), (1, 4)),
        ((6, [3.0], 1), (1, 4)),
        *[((vec_id, [1.0, 0.0], None), (0, vec_id)) for vec_id in (10, 11)],
    ]
    for vec_id, vector in enumerate(
        2 * [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]], start=20
    ):
        cases.append(((vec_id, vector, 1), (0, vec_id)))
    result = queries.similar_embeddings(
        spark, write_corpus(tmp_path, embeddings=[row for row, _ in cases])
    )
    assert_rows_equal(
        result,
        [
            (row[0], n_links, component_id, row[0] == component_id)
            for row, (n_links, component_id) in cases
        ],
    )
