"""Test near-duplicate embedding detection against a brute-force reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from daytally.llm.embedding_dedup import GraphSettings, cluster_embeddings
from daytally.llm.proximity_graph import (
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
)
from tests.llm.support import embeddings, reference_connected_components
from tests.support import collect_multiset, count_shuffled_or_written_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(
    cluster_sizes: list[int], noise_std: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(len(cluster_sizes), 32))), cluster_sizes, 0
    )
    return l2_normalize(
        centroids + noise_std * rng.normal(size=centroids.shape)
    ).astype(np.float32)


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = l2_normalize(vectors.astype(np.float64))
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_counts_each_edge_once_in_clusters_larger_than_a_shard(spark):
    vectors = np.vstack(
        [
            generate_clustered_vectors([200], 0.038, seed=1),
            generate_clustered_vectors([200, 120, 30, *[2] * 50, *[1] * 200], 0.01),
        ]
    )
    vectors = np.vstack([vectors, vectors[:3], 4 * vectors[-3:]])
    adjacency = reference_adjacency_matrix(vectors)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors)), settings=GraphSettings(shard_size=128)
    )

    assert set(
        collect_multiset(result_df, "vec_id", "n_links", "component_id", "kept")
    ) == {
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    }


def test_shuffle_volume_is_linear_for_large_near_duplicate_cluster(spark):
    embeddings_df = embeddings(
        spark, enumerate(generate_clustered_vectors([4_000, *[1] * 50], 0.01))
    )
    actual = Counter()

    def run_clustering() -> None:
        actual.update(
            collect_multiset(
                cluster_embeddings(
                    embeddings_df, settings=GraphSettings(shard_size=128)
                ),
                "n_links",
                "kept",
            )
        )

    # Comparing all pairs of the cluster's shards would replicate each vector about 100 times.
    assert count_shuffled_or_written_rows(spark, run_clustering) < 40 * 4_000
    assert actual == {(3_999, True): 1, (3_999, False): 3_999, (0, True): 50}


def test_recall_audit_widens_search_when_near_threshold_pairs_are_missed(spark):
    vectors = generate_clustered_vectors([2] * 400, 0.056)
    expected_degrees = reference_adjacency_matrix(vectors).sum(1)
    low_overlap_settings = GraphSettings(shard_size=64, overlap=1)

    result_pdf = (
        cluster_embeddings(
            embeddings(spark, enumerate(vectors)), settings=low_overlap_settings
        )
        .orderBy("vec_id")
        .toPandas()
    )

    assert 200 < expected_degrees.sum() < 700
    assert (result_pdf.n_links <= expected_degrees).all()
    assert (
        result_pdf.n_links.sum() / expected_degrees.sum()
        == result_pdf.audited_recall[0]
        >= 0.95
    )


def test_invalid_vectors_have_no_edges_and_threshold_is_exact(spark):
    def make_vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2), 0]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    below_threshold = make_vector_with_cosine(0.9 - 1e-12)
    rows = [
        (1, [1e-200, 0, 0]),
        (2, make_vector_with_cosine(0.9 + 1e-12)),
        (3, [below_threshold[0], 0, below_threshold[1]]),
        (4, [1e200, 0, 0]),
    ]
    rows += [
        (5, [1, 0]),
        (5, [1, 0]),
        (6, [2]),
        (None, [1, 0, 0]),
        *enumerate(invalid_vectors * 2, start=10),
    ]

    result_df = cluster_embeddings(embeddings(spark, rows, "double"))

    expected_connected = {(1, 2, 1): 1, (2, 2, 1): 1, (4, 2, 1): 1, (5, 1, 5): 2}
    expected_isolated = {(vec_id, 0, vec_id): 1 for vec_id in (3, 6, *range(10, 22))}
    assert (
        collect_multiset(result_df, "vec_id", "n_links", "component_id")
        == expected_connected | expected_isolated
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_robust_prune_drops_candidate_occluded_by_selected_neighbour():
    angles = np.radians([0, 30, 35, -60])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, 4]]), degree=3
    ).tolist() == [[1, 3, 4]]


def test_range_search_results_are_not_limited_by_beam_width():
    points = generate_clustered_vectors([60] * 10, 0.02)
    adjacency = range_search(
        points,
        build_graph(points, degree=8, beam=8),
        find_medoids(points),
        beam=8,
        least=0.9,
    )
    assert (
        adjacency & ~np.eye(600, dtype=bool) == reference_adjacency_matrix(points)
    ).all()
