"""Near-duplicate detection for embeddings, using a proximity graph built on overlapping cluster shards.

1. Exact duplicates are collapsed into one node, and each node is assigned to its few nearest clusters.
2. Each cluster forms one shard, or several if it is large. A task builds the graph for each shard.
3. Each node's adjacency lists are merged across its shards.
4. A *tile* is one shard, or a pair of shards from the same cluster. Its task searches the merged graph for each
   node, starting from medoids and expanding through all points in range, then verifies pairs in double precision.
5. Recall is estimated against brute-force link counts for a sample of nodes. If it is too low, the search is
   retried with more overlap and a wider beam.

Tasks emit counts and spanning stars instead of pairs, so output stays linear in the size of a near-duplicate
group. Work is also linear for a dense group larger than a shard: its members provably form a clique, so only
their links to other nodes need to be searched for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import (
    from_lists,
    sum_per_item,
    lengths_to_offsets,
    offsets_to_item_indices,
    to_padded_matrix,
    to_lists,
)
from daytally.llm.clusters import Cliques, Clusters
from daytally.llm.columns import hash_partition_id, is_finite_vector
from daytally.llm.components import find_connected_components, contract_to_stars
from daytally.llm.proximity_graph import build_graph, find_medoids, range_search
from daytally.llm.tasks import (
    Batches,
    bounded_sample,
    once_per_worker,
    apply_per_group,
    sum_over_partitions,
)
from daytally.operators.reshape import create_empty_df, union_by_name
from daytally.operators.skew import broadcast_if_small, skew_join
from daytally.session import materialize

# Lets the search traverse points slightly below the similarity threshold.
_RANGE_SLACK = 0.03
_ROWS_PER_STEP = 512
_MIN_SAMPLED_CLIQUE = 16
_LINKS_SCHEMA = "node bigint, root bigint, n_nodes bigint, n_vectors bigint"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the index and auditing its recall.

    Attributes:
        shard_size: approximate maximum number of nodes per shard. The average cluster is half this size.
        overlap: number of clusters each node is assigned to.
        degree: number of neighbours a node keeps in each shard after pruning.
        beam: number of candidates kept during greedy search.
        fit_components: maximum total number of vector components in the sample used to fit the clusters.
        audit_size: maximum number of nodes sampled to measure recall. Each is compared with all other nodes.
        min_recall: the search is retried if the audited recall is below this threshold.
        max_attempts: maximum number of search attempts.
    """

    shard_size: int = 2_048
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    fit_components: int = 2**22
    audit_size: int = 4_096
    min_recall: float = 0.95
    max_attempts: int = 4


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link vectors with cosine similarity of at least `min_cosine`. Pairs below the threshold are never linked.

    Output columns are `vec_id`; `n_links`, the number of directly linked vectors; `component_id`, the smallest id
    in the connected component; `kept`, whether that equals `vec_id`; and the search's overall `audited_recall`.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Neither are
    vectors of different dimensions. Rows with a null id are dropped, and repeated rows count as exact duplicates.
    """
    is_valid = is_finite_vector("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.filter(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.when(is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256))).alias(
            "digest"
        ),
    )
    duplicate_groups = rows.dropna(subset="digest").groupBy("digest", "embedding")
    nodes = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    link_dfs = [create_empty_df(embeddings.sparkSession, _LINKS_SCHEMA)]
    recall = 1.0
    for dim, node_count in (
        nodes.groupBy(F.size("embedding")).count().filter("count > 1").collect()
    ):
        dim_nodes = nodes.filter(F.size("embedding") == dim).drop("digest")
        links, dim_recall = _find_links_with_recall(
            dim_nodes, node_count, dim, min_cosine, settings
        )
        link_dfs = [*link_dfs, links]
        recall = min(recall, dim_recall)

    links = union_by_name(link_dfs)
    link_counts = links.groupBy("node").agg(F.sum("n_vectors").alias("n_vectors"))
    components = find_connected_components(links.select("node", "root"))
    digest_results = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (F.coalesce("n_vectors", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return skew_join(
        rows.drop("embedding"),
        materialize(digest_results),
        ["digest"],
        "left",
        left_id="vec_id",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _find_links_with_recall(
    nodes: DataFrame,
    node_count: int,
    dim: int,
    min_cosine: float,
    settings: GraphSettings,
) -> tuple[DataFrame, float]:
    sample_size = max(settings.fit_components // dim, 64)
    sample = _unit_vectors(
        bounded_sample(nodes, "node", sample_size, node_count).toArrow().sort_by("node")
    )
    target_clusters = 2 * node_count * settings.overlap / settings.shard_size
    clusters = Clusters.fit(sample, max(round(math.sqrt(target_clusters)), 1))
    cliques = Cliques.find(
        sample,
        min_cosine,
        max(settings.shard_size * len(sample) / node_count, _MIN_SAMPLED_CLIQUE),
    )
    audit_sample = bounded_sample(
        nodes, "node", min(settings.audit_size, sample_size), node_count
    ).toArrow()
    true_counts = _count_links_by_brute_force(nodes, audit_sample, min_cosine)
    for _ in range(settings.max_attempts):
        assigned = materialize(
            _assign_clusters(nodes, clusters, cliques, settings.overlap)
        )
        links = materialize(
            union_by_name(
                [
                    _search_links(assigned, node_count, min_cosine, settings),
                    _links_within_cliques(assigned),
                ]
            )
        )
        recall = _estimate_recall(links, audit_sample["node"], true_counts)
        if recall >= settings.min_recall:
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    return links, recall


def _assign_clusters(
    nodes: DataFrame, clusters: Clusters, cliques: Cliques, overlap: int
) -> DataFrame:
    """Add each node's nearest `clusters` and its `clique` id. Most nodes are in no clique and get 0."""
    get_clusters = once_per_worker(lambda: clusters)

    def assign_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            vectors = _unit_vectors(batch)
            nearest = get_clusters().nearest(vectors, overlap)
            cluster_lists = to_lists(
                nearest.ravel(), np.arange(len(batch) + 1) * nearest.shape[1]
            )
            yield batch.append_column("clusters", cluster_lists).append_column(
                "clique", pa.array(cliques.of(vectors))
            )

    return nodes.mapInArrow(
        assign_batches, f"{nodes.schema.toDDL()}, clusters array<bigint>, clique bigint"
    )


def _links_within_cliques(nodes: DataFrame) -> DataFrame:
    members = nodes.filter("clique > 0")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"),
        (F.count("*") - 1).alias("n_nodes"),
        F.sum("copies").alias("vectors"),
    )
    n_vectors = (F.col("vectors") - F.col("copies")).alias("n_vectors")
    return members.join(F.broadcast(cliques), "clique").select(
        "node", "root", "n_nodes", n_vectors
    )


def _search_links(
    nodes: DataFrame, node_count: int, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per tile and linked node, with its star's `root` and its linked node and vector counts."""
    # Each clique gets its own shards within a cluster. Clusters missing from this lookup have a single shard.
    sizes = (
        nodes.select(F.explode("clusters").alias("cluster"), "clique")
        .groupBy("cluster", "clique")
        .count()
    )
    shard_counts = F.collect_list(
        F.struct("clique", F.ceil(F.col("count") / settings.shard_size))
    )
    shard_lookup = sizes.groupBy("cluster").agg(
        F.map_from_entries(shard_counts).alias("shards")
    )
    shard_lookup = broadcast_if_small(
        shard_lookup.filter("size(shards) > 1 OR shards[0] IS DISTINCT FROM 1")
    )

    def make_shard_id(clique: Column, index: Column) -> Column:
        return F.shiftleft(clique, 32) + index

    def assign_shards(df: DataFrame) -> DataFrame:
        members = df.withColumn("cluster", F.explode("clusters")).join(
            shard_lookup, "cluster", "left"
        )
        members = members.withColumn("shards", F.expr("coalesce(shards, map(0L, 1L))"))
        return members.withColumn(
            "shard",
            make_shard_id(
                F.col("clique"), hash_partition_id(F.expr("shards[clique]"), "node")
            ),
        )

    num_groups = math.ceil(2 * node_count * settings.overlap / settings.shard_size)
    members = assign_shards(nodes).select("cluster", "shard", "node", "embedding")
    build_fn = partial(_build_shard, settings=settings)
    adjacency = apply_per_group(
        members,
        ["cluster", "shard"],
        num_groups,
        build_fn,
        "node bigint, neighbours array<bigint>",
    )
    merged_adjacency = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )

    other_shard = make_shard_id(F.col("other_clique"), F.col("other_number"))
    tiles = (
        assign_shards(nodes.join(merged_adjacency, "node"))
        .select("*", F.explode("shards").alias("other_clique", "other_shards"))
        .filter("clique = 0 OR clique != other_clique")
        .withColumn("other_number", F.expr("explode(sequence(0, other_shards - 1))"))
        .withColumns(
            {
                "low": F.least("shard", other_shard),
                "high": F.greatest("shard", other_shard),
            }
        )
        .select(
            "cluster",
            "low",
            "high",
            "shard",
            "node",
            "copies",
            "embedding",
            "clusters",
            "neighbours",
        )
    )
    search_fn = partial(_search_tile, min_cosine=min_cosine, beam=settings.beam)
    return apply_per_group(
        tiles, ["cluster", "low", "high"], num_groups, search_fn, _LINKS_SCHEMA
    )


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    adjacency = build_graph(_unit_vectors(shard), settings.degree, settings.beam)
    is_edge = adjacency < len(ids)
    return pa.table(
        {
            "node": ids,
            "neighbours": to_lists(
                ids[adjacency[is_edge]], lengths_to_offsets(is_edge.sum(1))
            ),
        }
    )


def _search_tile(tile: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    tile = tile.sort_by("node")
    ids, shard_ids, copies = (
        tile[name].to_numpy() for name in ("node", "shard", "copies")
    )
    neighbours, offsets = from_lists(tile["neighbours"])
    is_local = np.isin(neighbours, ids)
    local_offsets = lengths_to_offsets(sum_per_item(is_local, offsets, np.int64))
    adjacency = np.sort(
        to_padded_matrix(
            np.searchsorted(ids, neighbours[is_local]), local_offsets, len(ids)
        )
    )
    points = _unit_vectors(tile)
    shards = [
        np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
    ]
    entry_points = np.concatenate(
        [members[find_medoids(points[members])] for members in shards]
    )
    candidates = range_search(
        points, adjacency, entry_points, beam, min_cosine - _RANGE_SLACK
    )
    np.fill_diagonal(candidates, False)

    # To avoid double counting, a pair belongs only to the tile of its two shards in their first shared cluster.
    if tile["low"][0] != tile["high"][0]:
        candidates &= shard_ids[:, None] != shard_ids
    vectors = _scaled_vectors(tile)
    earlier_mask = _earlier_cluster_mask(tile)
    candidate_rows = np.flatnonzero(candidates.any(1))
    roots = np.arange(len(ids))
    n_nodes, n_vectors = np.zeros((2, len(ids)), np.int64)
    for rows in np.split(
        candidate_rows, range(_ROWS_PER_STEP, len(candidate_rows), _ROWS_PER_STEP)
    ):
        verified = candidates[np.ix_(rows, candidate_rows)] & (
            earlier_mask[rows] @ earlier_mask[candidate_rows].T == 0
        )
        verified &= (
            _cosine_similarities(vectors[rows], vectors[candidate_rows]) >= min_cosine
        )
        n_nodes[rows], n_vectors[rows] = (
            verified.sum(1),
            verified @ copies[candidate_rows],
        )
        src, dst = verified.nonzero()
        _, roots = contract_to_stars(
            np.append(np.arange(len(ids)), rows[src]),
            np.append(roots, candidate_rows[dst]),
        )
    return pa.table(
        {"node": ids, "root": ids[roots], "n_nodes": n_nodes, "n_vectors": n_vectors}
    ).filter(n_nodes > 0)


def _earlier_cluster_mask(tile: pa.Table) -> np.ndarray:
    """Return a binary node-by-cluster membership matrix for clusters with a lower id than the tile's."""
    clusters, offsets = from_lists(tile["clusters"])
    is_earlier = clusters < tile["cluster"][0].as_py()
    cluster_ids, column_indices = np.unique(clusters[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(cluster_ids)), np.float32)
    membership[offsets_to_item_indices(offsets)[is_earlier], column_indices] = 1
    return membership


def _count_links_by_brute_force(
    nodes: DataFrame, audit_sample: pa.Table, min_cosine: float
) -> np.ndarray:
    ids = audit_sample["node"].to_numpy()
    vectors = _scaled_vectors(audit_sample)
    get_queries = once_per_worker(lambda: vectors)

    def count_links(batches: Batches) -> np.ndarray:
        link_counts = np.zeros(len(ids), np.int64)
        for batch in _split_batches(batches):
            is_similar = (
                _cosine_similarities(get_queries(), _scaled_vectors(batch))
                >= min_cosine
            )
            link_counts += (
                is_similar & (ids[:, None] != batch["node"].to_numpy())
            ).sum(1)
        return link_counts

    return sum_over_partitions(nodes.select("node", "embedding"), count_links, len(ids))


def _estimate_recall(
    links: DataFrame, audit_ids: pa.ChunkedArray, true_counts: np.ndarray
) -> float:
    """Return the lower of overall and mean per-node recall, so that large groups cannot mask missed pairs."""
    if not true_counts.any():
        return 1.0
    audit_nodes = F.broadcast(
        links.sparkSession.createDataFrame(pa.table({"node": audit_ids}))
    )
    counts_by_node = dict(
        links.join(audit_nodes, "node").groupBy("node").sum("n_nodes").collect()
    )
    found_counts = np.array(
        [counts_by_node.get(node, 0) for node in audit_ids.to_pylist()]
    )[true_counts > 0]
    return float(
        min(
            found_counts.sum() / true_counts.sum(),
            np.mean(found_counts / true_counts[true_counts > 0]),
        )
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from pa.table(batch).to_batches(_ROWS_PER_STEP)


def _scaled_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two. This is exact and prevents overflow when squaring."""
    vectors = (
        from_lists(batch["embedding"])[0].astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _scaled_vectors(batch)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
