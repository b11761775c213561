"""Utilities for code point arrays, Unicode character classes and hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    find_run_offsets,
    to_binary,
)

OTHER, SPACE, LETTER, NUMBER = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _build_class_table() -> np.ndarray:
    codes = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    utf8 = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary(
        utf8, np.append(np.flatnonzero(is_character_start(utf8)), len(utf8))
    ).cast(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[codes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = LETTER
    table[codes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]] = NUMBER
    table[_WHITE_SPACE] = SPACE
    return table


def is_character_start(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (utf8 & 0xC0) != 0x80


CHAR_CLASS_TABLE = _build_class_table()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    utf32 = str(from_binary(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class SparseCounts(NamedTuple):
    """A sparse CSR matrix with one row per text, holding its distinct hash `buckets` and their `counts`."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def count_hashed_ngrams(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> SparseCounts:
    """Count character n-grams in `2**bits` hash buckets per text, lowercased and padded with a space at each end."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    codes, offsets = code_points(
        pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    )
    key_type = np.uint32 if len(texts) << bits < 2**32 else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) << bits

    # N-grams that cross a text boundary are assigned to a trailing sentinel row, which is dropped afterwards.
    ngram_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
    hashes, keys = np.ones(len(codes), np.uint32), []
    for order in range(1, max(orders) + 1):
        next_codes = codes[order - 1 :]
        hashes = hashes[: len(next_codes)]
        hashes = ((hashes ^ (hashes >> 15)) + next_codes) * _HASH_MULTIPLIER
        if order in orders:
            keys.append(ngram_row_keys[: len(hashes)] | (hashes >> (32 - bits)))
        ngram_row_keys[np.maximum(offsets[1:] - order, offsets[:-1])] = row_keys[-1]

    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    runs = find_run_offsets(sorted_keys[: np.searchsorted(sorted_keys, row_keys[-1])])
    unique_keys = sorted_keys[runs[:-1]]
    return SparseCounts(
        np.searchsorted(unique_keys, row_keys),
        (unique_keys & (2**bits - 1)).astype(np.intp),
        np.diff(runs),
    )
