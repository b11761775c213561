"""A hashed maximum-entropy language model with a class-factored softmax.

Each token maps to a *symbol*. The most frequent tokens have dedicated symbols, and the rest are bucketed by
suffix. Symbols are grouped into classes (Goodman, "Classes for Fast Maximum Entropy Training", ICASSP 2001),
so each prediction needs only two small softmaxes:

    P(token | history) = P(class | history) * P(symbol | class, history) * P(token | symbol)

Both softmaxes sum hashed weight rows for a bigram, a trigram and two skip-gram features. They use the unigram
distribution as a prior, and the last factor is a ratio of unigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import from_binary, splitmix64, shift_within_items

CLASSES = CLASS_SIZE = 32
SUFFIX_SYMBOLS = 509
WORD_SYMBOLS = CLASSES * CLASS_SIZE - SUFFIX_SYMBOLS

_FEATURES = 4
_TOKENS_PER_UPDATE = 2_048


class Tokens(NamedTuple):
    """A tokenized batch of texts. `ranks` holds each token's frequency rank, or -1 if out of vocabulary."""

    words: pa.Array
    offsets: np.ndarray
    ranks: np.ndarray
    symbols: np.ndarray


def split_into_tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace, and append an empty end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )


def endings(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into one of `SUFFIX_SYMBOLS` buckets."""
    utf8, offsets = from_binary(words)
    ends = offsets[1:]
    lengths = np.diff(offsets)
    utf8 = np.append(utf8, np.zeros(2, np.uint8))
    return (
        utf8[ends - 2].astype(np.int32) * 256 * (lengths > 1)
        + utf8[ends - 1] * (lengths > 0)
    ) % SUFFIX_SYMBOLS


def init_weights(hash_bits: int) -> np.ndarray:
    """Return zero weights for both softmaxes, with `2**hash_bits` rows per feature type."""
    return np.zeros((2, _FEATURES << hash_bits, CLASS_SIZE), np.float32)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent `words` in descending frequency order, their `counts`, and the smoothed count of each symbol.

    Symbols below `SUFFIX_SYMBOLS` are the shared suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    symbol_mass: np.ndarray

    def tokens(self, texts: pa.Array) -> Tokens:
        token_lists = split_into_tokens(texts)
        encoded = token_lists.flatten().dictionary_encode()
        ranks = pc.index_in(encoded.dictionary, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < WORD_SYMBOLS),
            SUFFIX_SYMBOLS + ranks,
            endings(encoded.dictionary),
        )
        indices = encoded.indices.to_numpy()
        return Tokens(
            token_lists.flatten(),
            token_lists.offsets.to_numpy(),
            ranks[indices],
            symbols[indices],
        )


class MaxEntModel:
    """Predicts the next symbol from `weights`, which `learn` updates in place."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray) -> None:
        self._weights = weights
        mass = np.maximum(vocabulary.symbol_mass, 1e-20).reshape(CLASSES, CLASS_SIZE)
        self._class_prior = np.log(mass.sum(1) / mass.sum()).astype(np.float32)
        self._member_prior = np.log(mass / mass.sum(1, keepdims=True)).astype(
            np.float32
        )

    def log10_of_symbols(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token's symbol, given the preceding tokens."""
        symbol_probs = np.ones(len(tokens.symbols))
        for batch, _, _, targets, probs in self._predictions(tokens):
            symbol_probs[batch] *= probs[np.arange(len(targets)), targets]
        return np.log10(symbol_probs)

    def learn(self, tokens: Tokens, learning_rate: float) -> None:
        """Run one pass of minibatch gradient descent."""
        # Viewing float pairs as complex numbers halves the number of scatter-add operations.
        columns = np.arange(CLASS_SIZE // 2)
        for _, weights, features, targets, gradient in self._predictions(tokens):
            gradient[np.arange(len(targets)), targets] -= 1
            for rows in features:
                # Cap the update at the mean gradient when many tokens in the minibatch share a row.
                rates = -1 / (
                    1 / learning_rate + np.bincount(rows)[rows].astype(np.float32)
                )
                indices = (rows * len(columns))[:, None] + columns
                updates = gradient * rates[:, None]
                np.add.at(
                    weights.view(np.complex64).ravel(),
                    indices.ravel(),
                    updates.view(np.complex64).ravel(),
                )

    def _predictions(
        self, tokens: Tokens
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token slice, weights, feature rows, targets and probabilities per minibatch and softmax."""
        rows_per_feature = self._weights.shape[1] // _FEATURES
        row_offsets = np.arange(_FEATURES)[:, None] * rows_per_feature
        contexts = (self._contexts(tokens) >> 32).astype(np.intp)
        classes, members = np.divmod(tokens.symbols, CLASS_SIZE)
        for start in range(0, len(classes), _TOKENS_PER_UPDATE):
            batch = slice(start, start + _TOKENS_PER_UPDATE)
            class_inputs = (
                contexts[:, batch],
                classes[batch],
                np.tile(self._class_prior, (len(classes[batch]), 1)),
            )
            member_inputs = (
                contexts[:, batch] + classes[batch],
                members[batch],
                self._member_prior.take(classes[batch], 0),
            )
            for weights, (hashes, targets, logits) in zip(
                self._weights, (class_inputs, member_inputs)
            ):
                features = row_offsets + (hashes & (rows_per_feature - 1))
                for rows in features:
                    logits += weights.take(rows, 0)
                probs = np.exp(logits.clip(-50, 30, out=logits), out=logits)
                probs /= (probs @ np.ones(CLASS_SIZE, np.float32))[:, None]
                yield batch, weights, features, targets, probs

    @staticmethod
    def _contexts(tokens: Tokens) -> np.ndarray:
        """Hash the previous word, the previous two symbols, and the individual symbols at lags 2 and 3."""
        num_symbols = CLASSES * CLASS_SIZE
        prev_word = shift_within_items(
            np.where(tokens.ranks >= 0, num_symbols + tokens.ranks, tokens.symbols),
            tokens.offsets,
            -1,
            -1,
        )
        lag1, lag2, lag3 = (
            shift_within_items(tokens.symbols, tokens.offsets, -lag, num_symbols)
            for lag in (1, 2, 3)
        )
        return splitmix64(
            np.stack([prev_word, lag2 * (num_symbols + 1) + lag1, lag2, lag3])
        )
