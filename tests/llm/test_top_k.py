"""Test the top-k threshold algorithm against a brute-force reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from daytally.llm.top_k import SortedLists, top_k
from tests.llm.support import embeddings
from tests.support import collect_multiset


def reference_top_k(rows: list[tuple], query_ids: range, k: int) -> Counter:
    quantized = {
        vec_id: [math.floor(1024 * component) for component in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    expected = Counter()
    for query_id in quantized.keys() & query_ids:
        dot_products = {
            vec_id: sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        scores = {
            vec_id: max(min(product, 2**63 - 1), -(2**63))
            for vec_id, product in dot_products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )
    return expected


def test_matches_reference_across_blocks_with_ties_and_edge_case_vectors(spark):
    vectors = (np.random.default_rng(0).integers(-2, 3, (150, 4)) / 3).tolist()
    edge_cases = [
        None,
        [1, None],
        [math.nan],
        [-math.inf],
        [],
        [0, 0, 0, 0],
        [1],
        [1e30, 1],
        [123456.789, -987654.321] * 3,
    ]
    rows = [*enumerate(edge_cases + vectors), (20, vectors[11]), (None, [1, 1, 1, 1])]
    df = embeddings(spark, rows, "double")
    assert collect_multiset(
        top_k(df.filter("vec_id < 60"), df, k=5, block_size=40)
    ) == reference_top_k(rows, range(60), 5)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = embeddings(spark, [(1, [1.0]), (2, [-0.0001])])
    empty_df = embeddings(spark, [])
    assert collect_multiset(top_k(df, df)) == {(1, 1, 2, -1024): 1, (2, 1, 1, -1024): 1}
    assert (
        top_k(df, empty_df)
        .union(top_k(empty_df, df))
        .union(top_k(empty_df, empty_df))
        .collect()
        == []
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(1, 3)),
        elements=st.integers(-3, 3),
    )
)
def test_sorted_lists_break_ties_like_a_full_sort(vectors):
    indices, _ = SortedLists(vectors.astype(float)).search(vectors.astype(float), 3)
    assert (
        indices == np.argsort(-vectors @ vectors.T, axis=1, kind="stable")[:, :3]
    ).all()


def test_threshold_terminates_search_early():
    vectors = np.floor(1024 * np.random.default_rng(0).normal(size=(20_000, 3)))
    sorted_lists = SortedLists(vectors)
    _, scores = sorted_lists.search(vectors[:1], 10)
    assert scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert sorted_lists.random_accesses < len(vectors) / 5
