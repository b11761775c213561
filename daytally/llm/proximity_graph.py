"""Build and search a single-layer proximity graph over the unit vectors of one shard.

The graph follows Subramanya et al., "DiskANN" (NeurIPS 2019), and is built by inserting batches of doubling size
with robust pruning. Each row of the adjacency matrix lists one point's neighbours, padded with the sentinel
value `len(points)`.
"""

from __future__ import annotations

import numpy as np

from daytally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_item_indices,
    to_padded_matrix,
    find_run_offsets,
)

_MEDOIDS = 12
_LONG_EDGES = 4
_ALPHA = 1.2
# Approximate number of vector components per batch of points, which bounds the size of the gathered arrays.
_COMPONENTS_PER_STEP = 2**15


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return medoids of well-separated regions as entry points, so searches don't all stall in one dense cluster."""
    similarities = [points @ points[0]]
    for _ in range(_MEDOIDS - 1):
        similarities.append(points @ points[np.max(similarities, 0).argmin()])
    region_ids = np.argmax(similarities, 0)
    regions = (
        np.flatnonzero(region_ids == region_id) for region_id in np.unique(region_ids)
    )
    return np.array(
        [
            members[(points[members] @ points[members].mean(0)).argmax()]
            for members in regions
        ]
    )


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the adjacency matrix: link each point to its greedy search results, add reverse edges, and prune both."""
    num_points = len(points)
    rng = np.random.default_rng(0)
    entry_points = find_medoids(points)
    order = np.concatenate(
        [
            entry_points,
            rng.permutation(np.setdiff1d(np.arange(num_points), entry_points)),
        ]
    )
    adjacency = np.full((num_points, degree + _LONG_EDGES), num_points)
    num_inserted = 0
    while num_inserted < num_points:
        batch = order[
            num_inserted : num_inserted
            + max(len(entry_points), min(num_inserted, _get_batch_size(points)))
        ]
        candidates, _ = greedy_search(
            points, adjacency, batch, np.tile(entry_points, (len(batch), 1)), beam
        )
        adjacency[batch, :degree] = robust_prune(points, batch, candidates, degree)
        _add_reverse_edges(points, adjacency[:, :degree], batch)
        num_inserted += len(batch)
        # A few random edges are exempt from pruning to keep clusters of near-duplicates connected to each other.
        adjacency[batch, degree:] = rng.choice(
            order[:num_inserted], (len(batch), _LONG_EDGES)
        )
    return adjacency


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates that are closer to one already selected.

    A second pass fills the remaining slots with candidates that are not closer to a selected neighbour by a
    factor of alpha.
    """
    num_points = len(points)
    rows = np.arange(len(nodes))[:, None]
    vectors = points.take(candidates, 0, mode="clip")
    distances = 1 - (vectors @ points[nodes, :, None])[..., 0]
    distances[(candidates == num_points) | (candidates == nodes[:, None])] = np.inf
    order = distances.argsort(1)
    candidates = candidates[rows, order]
    distances = distances[rows, order]
    vectors = vectors[rows, order]
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)

    selected = np.full((len(nodes), degree), num_points)
    counts = np.zeros(len(nodes), int)
    dist_to_selected = np.full_like(distances, np.inf)
    for slack in (1, _ALPHA**2):
        for rank in range(candidates.shape[1]):
            accepted = (
                (slack * dist_to_selected[:, rank] > distances[:, rank])
                & (counts < degree)
            ).nonzero()[0]
            selected[accepted, counts[accepted]] = candidates[accepted, rank]
            counts[accepted] += 1
            distances[accepted, rank] = np.inf
            dist_to_selected[accepted] = np.minimum(
                dist_to_selected[accepted], pairwise_distances[accepted, rank]
            )
    return selected


def greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first from `start_nodes`; return each query's `beam` nearest hits and their cosine similarities."""
    num_points = len(points)
    visited = np.zeros((len(queries), num_points + 1), bool)
    visited[:, num_points] = True
    nearest = np.full((len(queries), beam), num_points)
    cosines = np.full((len(queries), beam), -np.inf, np.float32)
    is_open = np.zeros(nearest.shape, bool)
    active = np.arange(len(queries))
    candidates = start_nodes
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        candidate_cosines = (
            points.take(candidates, 0, mode="clip") @ points[queries[active], :, None]
        )[..., 0]
        merged = np.hstack(
            [cosines[active], np.where(is_new, candidate_cosines, -np.inf)]
        )
        top_indices = (
            np.arange(len(active))[:, None] * merged.shape[1]
            + np.argsort(-merged)[:, :beam]
        )
        cosines[active] = merged.take(top_indices)
        nearest[active] = np.hstack([nearest[active], candidates]).take(top_indices)
        is_open[active] = np.hstack([is_open[active], is_new]).take(top_indices)

        active = active[is_open[active].any(1)]
        nearest_open = is_open[active].argmax(1)
        is_open[active, nearest_open] = False
        candidates = adjacency[nearest[active, nearest_open]]
    return nearest, cosines


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    least: float,
) -> np.ndarray:
    """Query every point and return a symmetric boolean matrix of the pairs found with cosine similarity >= `least`.

    A greedy search from the entry points finds the initial matches. The search then expands through every point
    in range, so the beam width does not limit the number of results.
    """
    num_points = len(points)
    matches = np.eye(num_points + 1, dtype=bool)
    for queries in np.split(
        np.arange(num_points),
        range(_get_batch_size(points), num_points, _get_batch_size(points)),
    ):
        start_nodes = np.column_stack(
            [np.tile(entry_points, (len(queries), 1)), queries]
        )
        nearest, cosines = greedy_search(points, adjacency, queries, start_nodes, beam)
        matches[queries[:, None], np.where(cosines >= least, nearest, num_points)] = (
            True
        )
    edges = matches.copy()
    edges[np.arange(num_points)[:, None], adjacency] = True
    matches = (matches | matches.T)[:num_points, :num_points]
    sources, targets = (edges | edges.T)[:num_points, :num_points].nonzero()

    matched_queries = np.flatnonzero(matches.sum(1) > 1)
    for queries in np.split(matched_queries, range(512, len(matched_queries), 512)):
        frontier = matches[:, queries]
        visited = frontier.copy()
        while frontier.any():
            # Pack one bit per query, so propagating all queries across an edge takes only a few bytes.
            reached_bits = np.bitwise_or.reduceat(
                np.packbits(frontier, axis=1)[targets], find_run_offsets(sources)[:-1]
            )
            frontier = (
                np.unpackbits(reached_bits, axis=1, count=len(queries)).view(bool)
                & ~visited
            )
            visited |= frontier
            in_frontier = frontier.any(1)
            frontier[in_frontier] &= points[in_frontier] @ points[queries].T >= least
            matches[:, queries] |= frontier
    return matches | matches.T


def _add_reverse_edges(
    points: np.ndarray, adjacency: np.ndarray, batch: np.ndarray
) -> None:
    """Link each target of the batch's edges back to its nearest sources, then re-prune its neighbour list."""
    num_points, degree = adjacency.shape
    sources = np.repeat(batch, degree)
    targets = adjacency[batch].ravel()
    sources = sources[targets < num_points]
    targets = targets[targets < num_points]
    order = np.lexsort((-np.vecdot(points[sources], points[targets]), targets))
    offsets = find_run_offsets(targets[order])
    is_nearest = (
        np.arange(len(order)) - offsets[offsets_to_item_indices(offsets)] < degree // 2
    )
    reverse_neighbours = to_padded_matrix(
        sources[order][is_nearest],
        lengths_to_offsets(np.minimum(np.diff(offsets), degree // 2)),
        num_points,
    )
    nodes = targets[order][offsets[:-1]]
    for start in range(0, len(nodes), _get_batch_size(points)):
        chunk = slice(start, start + _get_batch_size(points))
        candidates = np.hstack([adjacency[nodes[chunk]], reverse_neighbours[chunk]])
        adjacency[nodes[chunk]] = robust_prune(points, nodes[chunk], candidates, degree)


def _get_batch_size(points: np.ndarray) -> int:
    return max(_COMPONENTS_PER_STEP // max(points.shape[1], 64), 32)
