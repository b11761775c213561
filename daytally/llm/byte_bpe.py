"""Byte-level BPE encoding and decoding from a ranks file, matching the output of tiktoken.

Neither operation requires a shuffle. The ranks are broadcast, and each Python worker caches the pieces it has
already merged.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.arrays import (
    from_binary,
    from_lists,
    sum_per_item,
    lengths_to_offsets,
    chunk_by_size,
    to_binary,
    to_lists,
)
from daytally.llm.characters import code_points, is_character_start
from daytally.llm.columns import select_texts
from daytally.llm.pair_merging import PairMerger
from daytally.llm.pretokenizer import find_match_starts
from daytally.llm.tasks import SMALL_SLICE_BYTES, Batches, once_per_worker, text_slices
from daytally.llm.tokenizing import TOKENIZER_SLICE, PieceCache

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, offsets array<int>"
_IDS_PER_STEP = 2**18


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, the token `ids` and their starting UTF-8 byte `offsets`.

    No special tokens are used. Null or empty text produces no ids.
    """
    get_codec = _broadcast_codec(ranks_path)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in text_slices(batches, TOKENIZER_SLICE):
            yield pa.record_batch(
                [chunk["doc_id"], *get_codec().encode(chunk["text"])],
                ["doc_id", "ids", "offsets"],
            )

    return select_texts(documents).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id`, `ids`, `offsets` and the `decoded` bytes. Accepts any slice of the output of `encode`.

    Offsets are checked to detect a mismatched vocabulary or missing ids. `decoded` is null if a token does not
    align with its offset, an id is unknown, or either list is null or contains a null.
    """
    get_codec = _broadcast_codec(ranks_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, stop in chunk_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_STEP
            ):
                chunk = batch[start:stop]
                yield chunk.append_column(
                    "decoded", get_codec().decode(chunk["ids"], chunk["offsets"])
                )

    return encoded_df.select("doc_id", "ids", "offsets").mapInArrow(
        decode_batches, f"{_ENCODED_SCHEMA}, decoded binary"
    )


class ByteBpe:
    """Byte-level BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._cache = PieceCache(PairMerger(ranks).encode)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Out-of-vocabulary ids, including the sentinel after the highest id, map to empty bytes.
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.binary(),
        )
        self._sizes = pc.binary_length(self._tokens).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and their byte offsets for each text."""
        utf8, offsets = from_binary(texts)
        piece_starts = [np.zeros(0, np.int64)]
        for start, stop in chunk_by_size(np.diff(offsets), SMALL_SLICE_BYTES):
            char_starts = offsets[start] + np.flatnonzero(
                is_character_start(utf8[offsets[start] : offsets[stop]])
            )
            piece_starts.append(
                char_starts[find_match_starts(*code_points(texts[start:stop]))]
            )
        ids, id_offsets = self._cache.encode(
            utf8, offsets, np.concatenate(piece_starts)
        )
        token_starts = lengths_to_offsets(self._sizes[ids])[:-1] - np.repeat(
            offsets[:-1], np.diff(id_offsets)
        )
        return to_lists(ids, id_offsets), to_lists(
            token_starts.astype(np.int32), id_offsets
        )

    def decode(self, id_lists: pa.ListArray, offset_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the ids are inconsistent with their offsets."""
        lengths_match = pc.equal(
            id_lists.value_lengths(), offset_lists.value_lengths()
        ).fill_null(False)
        ids, id_offsets = from_lists(id_lists.filter(lengths_match))
        token_starts, _ = from_lists(offset_lists.filter(lengths_match))
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        utf8, byte_offsets = from_binary(self._tokens.take(ids))

        shift = token_starts - byte_offsets[:-1]
        is_invalid = (
            shift != shift[np.repeat(id_offsets[:-1], np.diff(id_offsets))]
        ) | (self._sizes[ids] == 0)
        decoded = pc.if_else(
            sum_per_item(is_invalid, id_offsets, bool),
            None,
            to_binary(utf8, byte_offsets[id_offsets]),
        )
        return pc.replace_with_mask(
            pa.nulls(len(id_lists), pa.binary()), lengths_match, decoded
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_codec(ranks_path: str) -> Callable[[], ByteBpe]:
    ranks = read_ranks(ranks_path)
    return once_per_worker(lambda: ByteBpe(ranks))
