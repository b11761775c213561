"""Tokenization and feature extraction for the PII tagger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import (
    offsets_to_item_indices,
    find_run_offsets,
    splitmix64,
    shift_within_items,
)
from daytally.llm.characters import (
    CHAR_CLASS_TABLE,
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    code_points,
)
from daytally.llm.pii_patterns import PATTERN_KINDS, Span, is_card_number, pattern_spans
from daytally.llm.skip_chain import TokenGraph

_SMALL, _CAPITAL, _DIGIT = 1, 2, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_MENTION_LENGTH = 3
_JOINERS = [ord(char) for char in "()-"]


class TokenizedTexts:
    """Texts tokenized into alphanumeric runs, with any other non-whitespace character as its own token.

    `starts` and `ends` are code point offsets within a token's text, and `offsets` delimit each text's tokens.
    """

    def __init__(self, texts: pa.Array) -> None:
        codepoints, text_offsets = code_points(texts)
        self._folded, _ = code_points(pc.utf8_lower(texts))
        classes = CHAR_CLASS_TABLE.take(codepoints)
        is_alnum = classes >= LETTER
        is_continuation = np.zeros(len(codepoints) + 1, bool)
        is_continuation[1:-1] = is_alnum[1:] & is_alnum[:-1]
        is_continuation[text_offsets] = False
        self._first = np.flatnonzero((classes != SPACE) & ~is_continuation[:-1])
        self._stop = np.flatnonzero((classes != SPACE) & ~is_continuation[1:]) + 1
        self._is_sign = classes[self._first] == OTHER
        letter_cases = np.where(
            codepoints == self._folded, np.int8(_SMALL), np.int8(_CAPITAL)
        )
        self._cases = letter_cases * (classes == LETTER) + np.int8(_DIGIT) * (
            classes == NUMBER
        )

        self.offsets = np.searchsorted(self._first, text_offsets)
        self.text_of = offsets_to_item_indices(self.offsets)
        self.starts, self.ends = (
            self._first - text_offsets[self.text_of],
            self._stop - text_offsets[self.text_of],
        )
        self.pattern_spans = [pattern_spans(text) for text in texts.to_pylist()]

    def marks(
        self, spans: Sequence[Sequence[Span]], label_by_kind: Mapping[str, int]
    ) -> np.ndarray:
        """Convert spans to token labels. Each token gets the label of an overlapping span, or 0 if none."""
        labels = np.zeros(len(self.starts), np.uint8)
        for text_spans, first, stop in zip(spans, self.offsets, self.offsets[1:]):
            for kind, start, end in text_spans:
                start_idx = first + self.ends[first:stop].searchsorted(start, "right")
                labels[
                    start_idx : first + self.starts[first:stop].searchsorted(end)
                ] = label_by_kind[kind]
        return labels

    def graph(self) -> TokenGraph:
        """Build word and shape features around each token, with skip edges between likely names and numbers.

        Skip edges link tokens in the same text that match case-insensitively and each contain an uppercase
        letter or a digit.
        """
        lengths = self.ends - self.starts
        case_flags = np.bitwise_or.reduceat(self._cases, self._first)
        word_hashes = self._word_hashes()
        word_at = {
            offset: shift_within_items(word_hashes, self.offsets, offset, 0)
            for offset in (-2, -1)
        }
        shapes = self._shapes(lengths, case_flags, is_echo=word_hashes == word_at[-1])
        # Format features only describe numbers, so they are zeroed for tokens that contain letters.
        has_no_letter = case_flags & (_SMALL | _CAPITAL) == 0
        formats = shapes * has_no_letter
        format_at = {
            offset: shift_within_items(formats, self.offsets, offset, 0) * has_no_letter
            for offset in (-2, -1, 1)
        }
        pattern_labels = self.marks(
            self.pattern_spans, dict.fromkeys(PATTERN_KINDS, 1) | {"card": 2}
        )
        templates = [
            (word_at[-1], shapes),
            (word_at[-2], word_at[-1], shapes),
            (pattern_labels,),
            (pattern_labels, shapes),
            (pattern_labels, format_at[-2], format_at[-1], formats),
            (pattern_labels, format_at[-1], formats, format_at[1]),
        ]
        features = np.repeat(
            splitmix64(np.arange(len(templates)))[:, None], len(word_hashes), 1
        )
        for feature, parts in zip(features, templates):
            for part in parts:
                feature ^= part
                feature *= _HASH_MULTIPLIER

        # Propagate left-context features to the later tokens of a full name or a multi-part number.
        is_title = case_flags == _CAPITAL | _SMALL
        is_numeric = (case_flags == _DIGIT) | np.isin(
            self._folded[self._first], _JOINERS
        )
        is_continuation = (
            sum(
                mask & shift_within_items(mask, self.offsets, -1, False)
                for mask in (is_title, is_numeric)
            )
            > 0
        )
        inherited = np.roll(features[:2], 1, axis=1) * is_continuation
        features = np.vstack(
            [
                features,
                inherited,
                np.roll(inherited, 1, axis=1) * (is_continuation & is_numeric),
            ]
        )
        is_mention = (case_flags > _SMALL) & (lengths >= _MIN_MENTION_LENGTH)
        # Pattern matches have exact boundaries, so break chains there to keep labels from spreading to neighbours.
        chain_offsets = find_run_offsets(self.text_of, pattern_labels)
        return TokenGraph(
            features,
            chain_offsets,
            (word_hashes + self.text_of.astype(np.uint64)) * is_mention,
        )

    def _word_hashes(self) -> np.ndarray:
        """Compute a polynomial hash of each lowercased token, as a difference of prefix sums modulo 2**64."""
        inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
        powers, inverse_powers = (
            np.full(len(self._folded), base).cumprod()
            for base in (_HASH_MULTIPLIER, inverse)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (powers * self._folded).cumsum()]
        )
        return splitmix64(
            (prefix_sums[self._stop] - prefix_sums[self._first])
            * inverse_powers[self._first]
        )

    def _shapes(
        self, lengths: np.ndarray, case_flags: np.ndarray, is_echo: np.ndarray
    ) -> np.ndarray:
        """Hash each token's shape: a symbol's code point, a number's length or card flag, or a word's casing.

        Shapes also encode whether a token follows the previous one without whitespace, and whether it repeats it.
        """
        shape_codes = np.where(
            case_flags == _DIGIT, np.minimum(lengths, 20), self._cases[self._first]
        )
        shape_codes = np.where(self._is_sign, self._folded[self._first], shape_codes)
        for token_idx in np.flatnonzero(
            (case_flags == _DIGIT) & (shape_codes >= 16) & (shape_codes <= 19)
        ):
            if is_card_number(
                "".join(
                    map(
                        chr,
                        self._folded[self._first[token_idx] : self._stop[token_idx]],
                    )
                )
            ):
                shape_codes[token_idx] = 0
        is_adjacent = self.starts == shift_within_items(self.ends, self.offsets, -1, -1)
        return splitmix64(
            ((shape_codes * 8 + case_flags) * 2 + is_adjacent) * 2 + is_echo
        )
