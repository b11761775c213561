"""Exact top-k search by integer inner product, using Fagin's threshold algorithm.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one candidate
block for one query block. It sorts the candidates along every dimension and scans each list in the direction
given by the sign of the query component. The values at the current depth give an upper bound on all unseen
scores, and a query stops once that bound cannot beat its k-th result (Fagin, Lotem and Naor, PODS 2001).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.arrays import from_lists, to_padded_matrix
from daytally.llm.columns import hash_partition_id, is_finite_vector
from daytally.llm.tasks import apply_per_group

_LONG = np.iinfo(np.int64)
_QUERIES_PER_STEP = 256


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_size: int = 8_192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Each component x is quantized to floor(`scale` * x). Ties go to the smaller `vec_id`, and self-matches are
    excluded. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, scores are clamped to the int64 range, and duplicate rows count once.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    query_blocks, candidate_blocks = (
        max(math.ceil(df.count() / block_size), 1) for df in (queries, candidates)
    )

    def replicate(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        valid_rows = df.filter(F.isnotnull("vec_id") & is_finite_vector("embedding"))
        return valid_rows.select(
            F.col("vec_id").cast("bigint"),
            "embedding",
            F.lit(block_col == "query_block").alias("is_query"),
            hash_partition_id(num_blocks, "vec_id").alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
                other_block_col
            ),
        )

    tiles = replicate(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).unionByName(
        replicate(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        )
    )
    search = partial(_search_tile, k=k, scale=scale)
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = apply_per_group(
        tiles,
        ["query_block", "candidate_block"],
        query_blocks * candidate_blocks,
        search,
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of integer-valued vectors, sorted along each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rising = np.argsort(vectors, axis=0)
        self.random_accesses = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and scores per query, ordered by descending score, then row index.

        Queries share sorted accesses, whose depth doubles each round, but terminate independently.
        """
        num_vectors, num_dims = self._vectors.shape
        k = min(k, num_vectors)
        result_rows, result_scores = np.zeros((2, len(queries), k), np.int64)
        rows, scores = np.zeros((2, len(queries), 0), np.int64)
        active = np.arange(len(queries))
        is_seen = np.zeros(num_vectors, bool)
        depth = 0
        while len(active):
            prev_depth = depth
            depth = min(2 * depth + 1, num_vectors)
            weights = queries[active]
            largest = self._rising[::-1][prev_depth:depth]
            smallest = self._rising[prev_depth:depth]
            new_rows = np.union1d(
                largest[:, (weights >= 0).any(0)], smallest[:, (weights < 0).any(0)]
            )
            new_rows = new_rows[~is_seen[new_rows]]
            is_seen[new_rows] = True
            self.random_accesses += len(active) * len(new_rows)

            new_scores = _inner_products(weights, self._vectors[new_rows])
            # Bitwise NOT reverses the sort order like negation, but cannot overflow.
            best_new = np.argsort(~new_scores, axis=1, kind="stable")[:, :k]
            rows = np.hstack([rows, new_rows[best_new]])
            scores = np.hstack([scores, np.take_along_axis(new_scores, best_new, 1)])
            best = np.lexsort((rows, ~scores))[:, :k]
            rows = np.take_along_axis(rows, best, 1)
            scores = np.take_along_axis(scores, best, 1)
            if rows.shape[1] < k:
                continue

            frontier = self._vectors[
                [largest[-1], smallest[-1]], np.arange(num_dims)
            ].reshape(1, -1)
            upper_bound = _inner_products(
                np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]), frontier
            )[:, 0]
            # Compare strictly: an unseen vector that equals the k-th score could still win the tie-break.
            is_done = (scores[:, -1] > upper_bound) | is_seen.all()
            result_rows[active[is_done]], result_scores[active[is_done]] = (
                rows[is_done],
                scores[is_done],
            )
            active = active[~is_done]
            rows = rows[~is_done]
            scores = scores[~is_done]
        return result_rows, result_scores


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued doubles, falling back to Python ints to avoid rounding."""
    if (
        float(np.abs(left).max(initial=0))
        * float(np.abs(right).max(initial=0))
        * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(left) @ to_python_int(right).T, _LONG.min, _LONG.max
    ).astype(np.int64)


def _search_tile(tile: pa.Table, k: int, scale: float) -> pa.Table:
    components, offsets = from_lists(tile["embedding"])
    with np.errstate(over="ignore"):
        vectors = to_padded_matrix(
            np.nan_to_num(np.floor(scale * components.astype(np.float64))), offsets
        )

    def select_distinct(mask: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        ids, first_rows = np.unique(
            tile["vec_id"].filter(mask).to_numpy(), return_index=True
        )
        return ids, vectors[mask.to_numpy()][first_rows]

    (query_ids, queries), (ids, candidates) = select_distinct(
        tile["is_query"]
    ), select_distinct(pc.invert(tile["is_query"]))
    matches = [np.zeros((3, 0), np.int64)]
    index = SortedLists(candidates)
    for start in range(0, len(queries) if len(ids) else 0, _QUERIES_PER_STEP):
        query_slice = slice(start, start + _QUERIES_PER_STEP)
        # Fetch one extra result, since the query may match itself.
        rows, scores = index.search(queries[query_slice], k + 1)
        triples = np.stack(
            np.broadcast_arrays(query_ids[query_slice, None], ids[rows], scores)
        )
        matches.append(triples[:, triples[0] != triples[1]])
    return pa.table(
        list(np.hstack(matches).copy(order="C")), ["query_id", "vec_id", "score"]
    )
