"""Word shingle hashing."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so the hashes can be reproduced in SQL.
_SEED = 42


def shingle_hashes(text: bytes, shingle_length: int) -> np.ndarray:
    """Return the XXH64 hash of every shingle of `shingle_length` consecutive words, joined by spaces.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_length`
    words forms a single shingle, and a text with no words produces no hashes.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_length, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
