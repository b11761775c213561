"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from a fresh model (see `id_mixture`), so it can be decoded independently. Coding is sequential
within a block, so it is vectorized across blocks with numpy, one *lane* per block. All arithmetic is exact, so
decoding is deterministic across machines.

A block has a header of three little-endian 32-bit integers (the number of ids, the vocabulary size, and the CRC-32
of the ids in that same integer format) followed by the payload, a big-endian binary fraction.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from itertools import batched

import numpy as np

from daytally.llm.arrays import lengths_to_offsets
from daytally.llm.id_mixture import (
    MAX_STEPS,
    MAX_VOCABULARY,
    STEPS_PER_WEIGHT_UPDATE,
    TOTAL_BITS,
    IncrementalModel,
    compute_encoding_intervals,
    fast_floor_divide,
)

_HEADER, _HEADER_BYTES = "<III", 12
_MAX_LANES = 2_560
# Number of lanes or steps to transpose at a time, chosen to fit in the CPU cache.
_TRANSPOSE_STRIP_SIZE = 16

# The interval is at most two digits wide. Below one digit, the coder renormalizes by emitting a digit.
_DIGIT_BITS = TOTAL_BITS
_DIGIT_BYTES = _DIGIT_BITS // 8
_DIGIT = 1 << _DIGIT_BITS


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail checksum validation."""


def encode_blocks(blocks: Sequence[np.ndarray], vocabulary_size: int) -> list[bytes]:
    """Compress each array of 1 to 16,384 token ids, all of which must be less than `vocabulary_size`."""
    if vocabulary_size > MAX_VOCABULARY:
        raise ValueError(f"A vocabulary may have at most {MAX_VOCABULARY} ids.")
    if not all(
        0 < len(ids) <= MAX_STEPS and 0 <= ids.min() and ids.max() < vocabulary_size
        for ids in blocks
    ):
        raise ValueError(f"A block must hold 1 to {MAX_STEPS} ids of the vocabulary.")
    return [
        block
        for batch in batched(blocks, _MAX_LANES)
        for block in _encode_lanes(batch, vocabulary_size)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block to token ids. Raises `CorruptBlockError` if a block is malformed or fails its checksum."""
    return [
        ids for batch in batched(blocks, _MAX_LANES) for ids in _decode_lanes(batch)
    ]


def _encode_lanes(blocks: Sequence[np.ndarray], vocabulary_size: int) -> list[bytes]:
    num_lanes = len(blocks)
    num_steps = max(map(len, blocks))
    lanes_by_last_step: dict[int, list[int]] = {}
    for lane, block in enumerate(blocks):
        lanes_by_last_step.setdefault(len(block) - 1, []).append(lane)

    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _DIGIT**2)
    digits = np.zeros((num_steps + 2) * num_lanes, np.int32)
    write_pos = np.arange(num_lanes)
    digit_counts = np.zeros(num_lanes, np.int64)
    for step, (start, size) in enumerate(
        _compute_intervals(blocks, num_steps, vocabulary_size)
    ):
        scale = width >> TOTAL_BITS
        low += scale * start
        width = scale * size
        renorm_lanes = (width < _DIGIT).nonzero()[0]
        renorm_low = low[renorm_lanes]
        positions = write_pos[renorm_lanes]
        digits[positions] = renorm_low >> _DIGIT_BITS
        write_pos[renorm_lanes] = positions + num_lanes
        low[renorm_lanes] = (renorm_low & (_DIGIT - 1)) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
        if step in lanes_by_last_step:
            # Padding after a short block only narrows its interval, so the remaining digits can be truncated.
            digit_counts[lanes_by_last_step[step]] = (
                write_pos[lanes_by_last_step[step]] // num_lanes + 2
            )
    digits[write_pos], digits[write_pos + num_lanes] = np.divmod(low, _DIGIT)

    # Digits were written with their carry bits, so propagate the carries now.
    digits = digits.reshape(-1, num_lanes)[: write_pos.max() // num_lanes + 2]
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _DIGIT_BITS
    payload = _transpose(digits).astype(">u4").view("V1, V3")["f1"]
    return [
        struct.pack(_HEADER, len(block), vocabulary_size, _checksum(block))
        + payload[lane, : digit_counts[lane]].tobytes()
        for lane, block in enumerate(blocks)
    ]


def _compute_intervals(
    blocks: Sequence[np.ndarray], num_steps: int, vocabulary_size: int
) -> np.ndarray:
    """Return the interval start and size for every step and lane. Shorter blocks are zero-padded."""
    intervals = np.empty((num_steps, 2, len(blocks)), np.int32)
    for offset in range(0, len(blocks), _TRANSPOSE_STRIP_SIZE):
        strip = blocks[offset : offset + _TRANSPOSE_STRIP_SIZE]
        ids = np.zeros(
            (len(strip), num_steps + -num_steps % STEPS_PER_WEIGHT_UPDATE), np.int32
        )
        for lane, block in zip(ids, strip):
            lane[: len(block)] = block
        intervals[..., offset : offset + _TRANSPOSE_STRIP_SIZE] = (
            compute_encoding_intervals(ids, vocabulary_size).transpose(2, 0, 1)[
                :num_steps
            ]
        )
    return intervals


def _decode_lanes(blocks: Sequence[bytes]) -> list[np.ndarray]:
    lengths, vocabulary_sizes, checksums = zip(*map(_parse_header, blocks))
    payload = np.frombuffer(
        b"".join(block[_HEADER_BYTES:] for block in blocks), "u1, >u2"
    )
    digits = payload["f0"].astype(np.int32) << 16 | payload["f1"]
    read_pos = (
        lengths_to_offsets([len(block) - _HEADER_BYTES for block in blocks])[:-1]
        // _DIGIT_BYTES
        + 1
    )
    offset_from_low = (
        digits[read_pos - 1].astype(np.int64) << _DIGIT_BITS | digits[read_pos]
    )

    model = IncrementalModel(np.array(vocabulary_sizes))
    width = np.full(len(blocks), _DIGIT**2)
    ids = np.zeros(
        (max(lengths), len(blocks)), np.min_scalar_type(max(vocabulary_sizes))
    )
    for step in range(len(ids)):
        scale = width >> TOTAL_BITS
        # Finished or corrupt lanes decode garbage, so mask the target to keep the model's table lookups in bounds.
        target = fast_floor_divide(offset_from_low & (_DIGIT**2 - 1), scale).astype(
            np.int32
        ) & (2**TOTAL_BITS - 1)
        ids[step], start, size = model.decode(target)
        offset_from_low -= scale * start
        width = scale * size
        renorm_lanes = (width < _DIGIT).nonzero()[0]
        read_pos[renorm_lanes] = positions = read_pos[renorm_lanes] + 1
        offset_from_low[renorm_lanes] = offset_from_low[
            renorm_lanes
        ] << _DIGIT_BITS | digits.take(positions, mode="clip")
        width[renorm_lanes] <<= _DIGIT_BITS

    decoded = [lane[:length] for lane, length in zip(_transpose(ids), lengths)]
    if tuple(map(_checksum, decoded)) != checksums:
        raise CorruptBlockError("The ids of a block do not match its checksum.")
    return decoded


def _transpose(matrix: np.ndarray) -> np.ndarray:
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), _TRANSPOSE_STRIP_SIZE):
        result[:, row : row + _TRANSPOSE_STRIP_SIZE] = matrix[
            row : row + _TRANSPOSE_STRIP_SIZE
        ].T
    return result


def _parse_header(block: bytes) -> tuple[int, int, int]:
    if (
        len(block) < _HEADER_BYTES + 2 * _DIGIT_BYTES
        or (len(block) - _HEADER_BYTES) % _DIGIT_BYTES
    ):
        raise CorruptBlockError("A block is cut short.")
    length, vocabulary_size, checksum = struct.unpack_from(_HEADER, block)
    if not (0 < length <= MAX_STEPS and 0 < vocabulary_size <= MAX_VOCABULARY):
        raise CorruptBlockError("A block has an impossible header.")
    return length, vocabulary_size, checksum


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
