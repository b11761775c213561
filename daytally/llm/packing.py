"""Best-fit packing of documents into training sequences, with a lower-bound optimality check.

Pieces are hashed into partitions of bounded size. Each partition is packed with best-fit decreasing, and its
sequence count is compared with a lower bound. A partition that meets its bound is provably optimal and is
finalized. Partially filled sequences from the others are reshuffled into new partitions, which are packed and
checked again. Packing uses only lengths; the other columns are staged in a Parquet table and joined back once
the placements are known.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_item_indices,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from daytally.llm.bin_packing import best_fit_decreasing, lower_bound
from daytally.llm.columns import hash_partition_id, select_texts
from daytally.llm.tasks import Batches, apply_per_group, stored, text_slices
from daytally.llm.tokenizing import TOKENIZER_SLICE, broadcast_tokenizer
from daytally.operators.reshape import union_by_name
from daytally.session import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "gap")
_PACKED_SCHEMA = "key bigint, length bigint, sequence_id bigint, offset bigint, partition bigint, gap bigint, is_full boolean"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. A null or empty text yields one piece
    containing just `end_id`. The output columns are `doc_id`, `piece` (zero-based), `start` (token offset in
    the document), `length`, and `ids` (little-endian uint32).
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer = broadcast_tokenizer(tokenizer_path, end_id)

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in text_slices(batches, TOKENIZER_SLICE):
            ids, offsets = tokenizer().encode(batch["text"])
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_idx = offsets_to_item_indices(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.where(
                piece_idx == 0, (token_counts[doc_idx] - 1) % capacity + 1, capacity
            )
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary(ids.astype("<u4"), piece_offsets),
                }
            )

    return select_texts(documents).mapInArrow(
        split_into_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 16_384,
    max_exchanges: int = 3,
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of at most `capacity` tokens, aiming for the fewest sequences.

    Input columns are preserved, and these are added or replaced: `sequence_id`; `offset` in the sequence,
    contiguous from 0; the `partition` that finalized the sequence; and that partition's optimality `gap`, an
    upper bound on the sequences that any other packing could save. Full pieces skip packing and get
    partition -1. Duplicate rows are placed separately, and the order of equal-length pieces is unspecified.
    A `length` outside 1 to `capacity` raises an error.

    Args:
        partition_size: approximate number of pieces packed together in one task.
        max_exchanges: maximum reshuffle rounds for partitions with a gap. A round never adds a sequence.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length").cast("bigint")).otherwise(
        F.raise_error("A piece does not fit a sequence.")
    )
    key = F.monotonically_increasing_id().alias("key")
    row = F.struct("*").alias("row")
    keyed = stored(
        pieces.drop(*_PLACEMENT_COLUMNS).select(key, length.alias("length"), row),
        "pieces",
    )

    singletons = keyed.select("key", "length", F.col("key").alias("sequence_id"))
    finalized = [
        singletons.filter(F.col("length") == capacity).withColumns(
            _bigint_literals(offset=0, partition=-1, gap=0)
        )
    ]
    pending = singletons.filter(F.col("length") < capacity)
    partition_offset = 0
    for exchange in range(max_exchanges + 1):
        num_partitions = math.ceil(pending.count() / partition_size)
        if num_partitions == 0:
            break
        pending = pending.withColumn(
            "partition",
            partition_offset
            + hash_partition_id(num_partitions, "sequence_id", F.lit(exchange)),
        )
        packed = materialize(
            apply_per_group(
                pending,
                ["partition"],
                num_partitions,
                partial(_repack, capacity=capacity),
                _PACKED_SCHEMA,
            )
        )
        if num_partitions == 1 or exchange == max_exchanges:
            finalized.append(packed)
            break
        needs_repack = (F.col("gap") > 0) & ~F.col("is_full")
        finalized.append(
            packed.filter(~needs_repack).withColumns(_bigint_literals(gap=0))
        )
        pending = packed.filter(needs_repack).select("key", "length", "sequence_id")
        partition_offset = partition_offset + num_partitions

    placements = union_by_name(
        df.select("key", *_PLACEMENT_COLUMNS) for df in finalized
    )
    return keyed.join(placements, "key").select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _bigint_literals(**values: int) -> dict:
    return {name: F.lit(value).cast("bigint") for name, value in values.items()}


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition unless that would add sequences. Each sequence's id is the key of its first piece."""
    partition = partition.sort_by("key")
    keys, lengths, bins = (
        partition[name].to_numpy() for name in ("key", "length", "sequence_id")
    )
    repacked = best_fit_decreasing(lengths, capacity)
    if repacked.max() < len(np.unique(bins)):
        bins = repacked

    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    sequence_offsets = find_run_offsets(bins[order])
    sequence_idx = offsets_to_item_indices(sequence_offsets)
    token_offsets = lengths_to_offsets(lengths)
    first_piece_idx = sequence_offsets[sequence_idx]
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": keys[first_piece_idx],
            "offset": token_offsets[:-1] - token_offsets[first_piece_idx],
            "partition": partition["partition"],
            "gap": np.full(
                len(keys), len(sequence_offsets) - 1 - lower_bound(lengths, capacity)
            ),
            "is_full": (np.diff(token_offsets[sequence_offsets]) == capacity)[
                sequence_idx
            ],
        }
    )
