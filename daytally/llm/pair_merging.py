"""Rank-based byte-pair encoding (BPE): merge the lowest-ranked adjacent pair first, and the leftmost on ties."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import from_binary, sum_per_item, lengths_to_offsets, to_lists

_NO_MERGE = np.iinfo(np.int32).max

# Pieces up to this many bytes use the vectorized merge, whose cost is quadratic in piece length.
_SHORT_PIECE_LENGTH = 48


class PairMerger:
    """Encodes pieces of text using a BPE rank table, which must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. A piece already in the vocabulary is encoded as a single token."""
        utf8, offsets = from_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more ids than bytes, so its ids can be written starting at its byte offset.
        ids = np.full(len(utf8), -1, np.int32)
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_idx >= 0]] = self._token_ids[vocab_idx[vocab_idx >= 0]]

        is_short = (vocab_idx < 0) & (lengths <= _SHORT_PIECE_LENGTH)
        self._merge_side_by_side(utf8, starts[is_short], lengths[is_short], ids)
        for piece_idx in np.flatnonzero((vocab_idx < 0) & ~is_short):
            merged = self._merge_with_heap(pieces[piece_idx].as_py())
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return to_lists(
            ids[ids >= 0], lengths_to_offsets(sum_per_item(ids >= 0, offsets, np.int64))
        )

    def _merge_side_by_side(
        self, utf8: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge pieces in matrices batched by token count. Each merge moves a piece to the next narrower batch."""
        max_width = lengths.max(initial=0)
        tokens = np.zeros((0, max_width), np.int32)
        active_starts = np.zeros(0, np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            tokens = np.vstack(
                [tokens, self._byte_ids[utf8[new_starts[:, None] + np.arange(width)]]]
            )
            active_starts = np.append(active_starts, new_starts)
            merge_ranks = np.full(tokens.shape, _NO_MERGE, np.int32)
            pairs = tokens[:, :-1].astype(np.int64) << 32 | tokens[:, 1:]
            merge_ranks[:, :-1] = self._merged[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)

            best_cols = merge_ranks.argmin(1)
            rows = np.arange(len(tokens))
            is_done = merge_ranks[rows, best_cols] == _NO_MERGE
            ids[active_starts[is_done, None] + np.arange(width)] = tokens[is_done]
            tokens[rows, best_cols] = merge_ranks[rows, best_cols]
            active_starts = active_starts[~is_done]
            tokens = tokens[
                ~is_done[:, None] & (np.arange(width) != best_cols[:, None] + 1)
            ].reshape(len(active_starts), width - 1)

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Merge one piece using a min-heap of candidate pairs, with token boundaries indexed in both directions."""
        start_to_end = {start: start + 1 for start in range(len(piece))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = start_to_end.get(start)
            if start_to_end.get(middle) == end:
                del start_to_end[middle], end_to_start[middle]
                start_to_end[start], end_to_start[end] = end, start
                push_candidate(end_to_start.get(start), end)
                push_candidate(start, start_to_end.get(end))
        return [self._ranks[piece[start:end]] for start, end in start_to_end.items()]
