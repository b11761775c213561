"""Connected components of the duplicate graph, computed by iterative star contraction within tasks.

Each task contracts its local edges into stars centred on root nodes. A node that appears in several stars
connects their roots, and those roots form the smaller graph for the next iteration. Rows are always shuffled by
member node, never by root, so even a very large component does not create a hot key.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import splitmix64
from daytally.llm.columns import hash_partition_id
from daytally.llm.tasks import Batches, apply_per_group
from daytally.operators.skew import skew_join
from daytally.session import materialize


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the root of each node's connected component.

    Roots are chosen by hash. With the smallest id as root, a long chain of increasing ids would barely shrink.
    """
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    hash_order = np.argsort(splitmix64(nodes, seed))
    rank = np.argsort(hash_order)
    edges = rank[node_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(0), edges.min(0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[hash_order[parent[rank]]]


def find_connected_components(
    edges: DataFrame, rows_per_task: int = 250_000
) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest node id reachable from it."""
    members = materialize(
        edges.mapInArrow(_contract_batches, "node bigint, root bigint")
    )
    levels = []
    while True:
        num_groups = max(math.ceil(members.count() / rows_per_task), 1)
        grouped = members.withColumn("group", hash_partition_id(num_groups, "node"))
        merge_fn = partial(_merge_roots, seed=len(levels) + 1)
        merged = materialize(
            apply_per_group(
                grouped,
                ["group"],
                num_groups,
                merge_fn,
                "node bigint, root bigint, is_settled boolean",
            )
        )
        levels.append(merged.filter("is_settled").drop("is_settled"))
        if num_groups == 1:
            break
        members = merged.filter("NOT is_settled").drop("is_settled")

    roots = levels.pop()
    for level in reversed(levels):
        joined = skew_join(
            level, roots.toDF("root", "top"), ["root"], "left", left_id="node"
        )
        roots = materialize(
            joined.select("node", F.coalesce("top", "root").alias("root"))
        )
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return skew_join(roots, component_ids, ["root"], left_id="node").drop("root")


def _contract_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            list(contract_to_stars(batch[0].to_numpy(), batch[1].to_numpy())),
            ["node", "root"],
        )


def _merge_roots(members: pa.Table, seed: int) -> pa.Table:
    """Merge roots that share a node. Return one settled row per node, plus star edges for the merged roots."""
    row_roots = members["root"].to_numpy()
    nodes, first_row, node_indices = np.unique(
        members["node"].to_numpy(), return_index=True, return_inverse=True
    )
    old_roots, new_roots = contract_to_stars(
        row_roots, row_roots[first_row][node_indices], seed
    )
    is_merged = np.isin(new_roots, new_roots[new_roots != old_roots])
    return pa.table(
        {
            "node": np.concatenate([nodes, old_roots[is_merged]]),
            "root": np.concatenate(
                [
                    new_roots[np.searchsorted(old_roots, row_roots[first_row])],
                    new_roots[is_merged],
                ]
            ),
            "is_settled": np.arange(len(nodes) + is_merged.sum()) < len(nodes),
        }
    )
