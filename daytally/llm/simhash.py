"""SimHash near-duplicate detection using a grid-based similarity join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints.

The 32 axes are partitioned across `max_distance // 2 + 1` grids of unit cells. Two points within `max_distance`
fall in the same or adjacent cells of at least one grid. Each point is therefore assigned to one *home* cell per
grid and *probes* the next cell along each axis. Candidate pairs are filtered by the lower bound, then verified by
exact Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.arrays import (
    offsets_to_item_indices,
    concat_ranges,
    find_run_offsets,
    chunk_by_size,
)
from daytally.llm.columns import hash_partition_id
from daytally.llm.components import find_connected_components, contract_to_stars
from daytally.llm.shingles import shingle_hashes
from daytally.llm.tasks import Batches, apply_text_udf
from daytally.operators.skew import broadcast_if_small, skew_join
from daytally.session import materialize

_AXES = 32
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
_PAIRS_PER_STEP = 2**20


def fingerprint(text: Column | str = "text", shingle_length: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingle hashes, or zero if it has no words."""
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_length=shingle_length), "bigint", text
    )


def simhash_classes(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    tile_size: int = 2_048,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Null and empty texts have fingerprint zero, which is matched like any other. Rows with a null id are
    dropped, and duplicate rows are preserved. See `cluster_fingerprints` for the arguments.
    """
    valid_df = documents.filter(F.isnotnull("doc_id"))
    fingerprints_df = valid_df.select(
        F.col("doc_id").cast("bigint"),
        fingerprint("text", shingle_length).alias("fingerprint"),
    )
    return cluster_fingerprints(fingerprints_df, max_distance, tile_size)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_size: int = 2_048
) -> DataFrame:
    """Add `component_id` to a DataFrame with non-null `doc_id` and `fingerprint` columns.

    Args:
        max_distance: maximum Hamming distance at which two fingerprints are linked.
        tile_size: cells with more points than this are split into tiles that together cover all their pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    fingerprints_df = materialize(fingerprints_df)
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    tiles_df = (
        _assign_tiles(_assign_cells(points_df, max_distance), tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "visits")
    )
    edges_df = tiles_df.mapInArrow(
        partial(_find_links_in_tiles, max_distance=max_distance),
        "node bigint, root bigint",
    )
    # Two Python operators in one stage would double the workers per executor, and each retains its memory afterwards.
    clusters_df = points_df.join(
        find_connected_components(materialize(edges_df)), "node", "left"
    )
    clusters_df = materialize(
        clusters_df.select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
    )
    return skew_join(fingerprints_df, clusters_df, ["fingerprint"], left_id="doc_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest `doc_id`, with all its columns. Null ids are dropped."""
    clusters_df = simhash_classes(documents, shingle_length, max_distance)
    canonical_ids_df = clusters_df.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    canonical_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        canonical_df.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_length: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        hashes = shingle_hashes(text, shingle_length)
        majority_bits[i] = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            > len(hashes) // 2
        )
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _assign_cells(points_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each point into one row per home or probe `cell`, with `visits` marking the probes.

    Hash collisions are harmless because they only merge cells.
    """
    # Each segment's popcount fits in the segment's own two bits, so a point also packs into a single integer.
    popcounts = F.col("counts")
    num_grids = max_distance // 2 + 1
    cells = []
    for grid in range(num_grids):
        shifts = range(2 * grid, 2 * _AXES, 2 * num_grids)
        home_cell = popcounts.bitwiseAND(
            _to_signed_int64(sum(3 << shift for shift in shifts))
        )
        cells.append(F.xxhash64(F.lit(grid), home_cell))
        for shift in shifts:
            popcount = F.shiftright(popcounts, shift).bitwiseAND(3)
            probe_cell = home_cell.bitwiseXOR(F.shiftleft(2 * popcount + 1, shift))
            cells.insert(0, F.when(popcount < 2, F.xxhash64(F.lit(grid), probe_cell)))

    low = F.col("fingerprint").bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    high = F.shiftright("fingerprint", 1).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    embedded_df = points_df.withColumn(
        "counts", F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    )
    cells_df = embedded_df.select(
        "*", F.posexplode(F.array(*cells)).alias("place", "cell")
    ).filter(F.isnotnull("cell"))
    return cells_df.select(
        "cell", (F.col("place") < _AXES).alias("visits"), "fingerprint", "node"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_tiles(cells_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition the points of each oversized cell into slices, and assign a `tile` to every pair of slices."""
    slice_counts_df = cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    joined_df = cells_df.join(
        broadcast_if_small(slice_counts_df.filter("slices > 1")), "cell", "left"
    ).fillna(1, "slices")
    slice_id = hash_partition_id(F.col("slices"), "fingerprint")
    replicated_df = joined_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile_id = F.xxhash64(
        "cell", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    return replicated_df.select(tile_id.alias("tile"), "visits", "fingerprint", "node")


def _find_links_in_tiles(batches: Batches, max_distance: int) -> Batches:
    """Yield matching pairs contracted to star graphs, which preserves connectivity with few rows for dense tiles."""
    for batch in _align_batches_to_tiles(batches):
        tile_ids, is_probe, fingerprints, nodes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        fingerprints = fingerprints.view(np.uint64)
        points = _unary_counts(fingerprints)

        # Home rows sort before probes within a tile, and each row is compared with the home rows that precede it.
        tile_offsets = find_run_offsets(tile_ids)
        tile_starts = tile_offsets[offsets_to_item_indices(tile_offsets)]
        home_rows_before = np.cumsum(~is_probe) - ~is_probe
        candidate_counts = home_rows_before - home_rows_before[tile_starts]
        for start, stop in chunk_by_size(candidate_counts, _PAIRS_PER_STEP):
            left = np.repeat(np.arange(start, stop), candidate_counts[start:stop])
            right = concat_ranges(tile_starts[start:stop], candidate_counts[start:stop])
            in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
            left, right = left[in_range], right[in_range]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            if is_match.any():
                yield pa.record_batch(
                    list(
                        contract_to_stars(nodes[left[is_match]], nodes[right[is_match]])
                    ),
                    ["node", "root"],
                )


def _unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary (00, 01 or 11), so Manhattan distance becomes Hamming distance."""
    low = fingerprints & _LOW_BIT_OF_EACH_SEGMENT
    high = (fingerprints >> 1) & _LOW_BIT_OF_EACH_SEGMENT
    return ((low & high) << 1) | low | high


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Realign the boundaries of sorted batches so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_offsets(combined["tile"].to_numpy())[-2]
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending
