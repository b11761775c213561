"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daytally.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    chunk_by_size,
    to_binary,
    to_lists,
)
from daytally.llm.tasks import once_per_worker

# Each slice of texts requires a full cache scan, so slices should not be much smaller than this.
TOKENIZER_SLICE = 2**22

_BYTES_PER_CALL = 2**13
_WORDS_PER_TEXT = 64
_PLAIN_WORD_PATTERN = r"\A[ \n]\pL+\z"
# The characters that represent a space and a line feed in byte-level vocabularies.
_SEPARATORS = ("\u0120", "\u010a")

# Per-word encoding is assumed safe if splitting this text with `_find_word_starts` does not change its token ids.
_PROBE_TEXT = "It's one.Two, three  four \n five.\nSix\n\nof the U.S., e.g. 3.14, 1,000... Été, à x.com/y\tA-b! "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Caches the token ids of text pieces.

    When full, it evicts the newer half, because the pieces seen first tend to be the most frequent.
    """

    def __init__(
        self, encode_new: Callable[[pa.Array], pa.ListArray], max_bytes: int = 2**26
    ) -> None:
        self._encode_new = encode_new
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, utf8: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts at the byte positions `starts` and return their token ids and per-text offsets."""
        pieces = to_binary(utf8, np.append(starts, len(utf8))).dictionary_encode()
        ids, piece_offsets = from_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids, piece_offsets[np.searchsorted(starts, offsets)]

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        # Look up cached pieces in the small set of distinct pieces, so Arrow builds its hash table on the small side.
        match_indices = pc.index_in(self._pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_new(distinct_pieces.take(misses))]
            )
            self._pieces = pa.concat_arrays(
                [self._pieces, distinct_pieces.take(misses)]
            )
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids


class DocumentTokenizer:
    """Encodes texts with the `tokenizers` library and appends `end_id` to each.

    No special tokens are added, and special token strings in the input are treated as ordinary text. If tokens
    never cross word boundaries, each distinct word is encoded once; otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark gives each task one core, so the library should not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(end_id, *vocabulary.values()) + 1

        # Vocabularies mark word boundaries with a suffix on the last token or leading whitespace on the first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_marked = np.zeros(self.vocabulary_size, bool)
        for token, token_id in vocabulary.items():
            self._is_marked[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SEPARATORS)
            )

        utf8, offsets = from_binary(pa.array([_PROBE_TEXT]))
        words = to_binary(utf8, np.append(_find_word_starts(utf8, offsets), len(utf8)))
        self._by_word = (
            self._encode_words(words).flatten()
            == self._encode_each(to_binary(utf8, offsets)).flatten()
        )
        self._cache = PieceCache(
            self._encode_words if self._by_word else self._encode_each
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text."""
        utf8, offsets = from_binary(texts)
        starts = (
            _find_word_starts(utf8, offsets)
            if self._by_word
            else np.unique(offsets)[:-1]
        )
        ids, id_offsets = self._cache.encode(utf8, offsets, starts)
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _encode_words(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating plain words for speed and splitting their ids at word boundary markers."""
        is_plain = pc.match_substring_regex(
            pieces.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        utf8, offsets = from_binary(pieces.filter(is_plain))
        texts = (
            to_binary(utf8, np.append(offsets[:-1:_WORDS_PER_TEXT], len(utf8)))
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        boundaries = np.flatnonzero(self._is_marked[ids])
        if len(boundaries) != len(offsets) - 1:
            return self._encode_each(pieces)
        plain_ids = to_lists(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_each(pieces.filter(~is_plain))]
        ).take(indices)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start, stop in chunk_by_size(
            pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL
        ):
            words = (
                pieces[start:stop]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
            )
        return to_lists(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


def broadcast_tokenizer(path: str, end_id: int) -> Callable[[], DocumentTokenizer]:
    """Broadcast a `tokenizers` JSON file so that executors do not need a local copy."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return once_per_worker(lambda: DocumentTokenizer(tokenizer_json, end_id))


def _find_word_starts(utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text starts, whitespace after a visible character, and punctuation after a Latin letter."""
    ends_visible = (utf8 > 0x20) & (utf8 < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    ends_visible[1:] |= (utf8[:-1] >= 0xC3) & (utf8[:-1] < 0xE0)
    lowercase, next_byte = utf8 | 0x20, utf8[1:]
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (utf8[:-1] == 0xC3) & (lowercase[1:] != 0xB7)
    is_start = np.zeros(len(utf8) + 1, bool)
    is_start[1:-1] = ends_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_start[1:-1] |= is_letter[:-1] & (next_byte >= ord("!")) & (next_byte <= ord("/"))
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])
