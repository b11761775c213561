"""A skip-chain conditional random field (Sutton and McCallum, ICML workshop 2004), vectorized across texts.

Edges between adjacent tokens share one table of potentials. Skip edges between successive mentions of the same
word in a text, at any distance, share another. Each edge type forms chains, but together they form cycles, so
marginals are computed by loopy belief propagation. Arrays have one row per label and one column per token.

Label 0 marks non-entity tokens. A word gets skip edges only if the local context of at least one mention makes
that label unlikely, since repetition alone must not turn an ordinary word into an entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from daytally.llm.arrays import lengths_to_offsets, find_run_offsets

_ROUNDS = 3
_NEIGHBOUR_STEPS, _MENTION_STEPS = 2, 6
_MIN_BATCHES_WITH_FEATURE = 4


class TokenGraph(NamedTuple):
    """Tokens with one row of hashed `features` per template, and the `offsets` of contiguous token sequences.

    Tokens with the same non-zero `mention_keys` value are connected by skip edges.
    """

    features: np.ndarray
    offsets: np.ndarray
    mention_keys: np.ndarray


class _Chains:
    """Message-passing state for concatenated chains that share a table of log-potentials."""

    def __init__(self, offsets: np.ndarray, log_potentials: np.ndarray) -> None:
        self._potentials = np.exp(log_potentials)
        offsets = np.unique(offsets)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._from_left, self._from_right = np.ones(
            (2, len(log_potentials), offsets[-1]), np.float32
        )

    def pass_messages(self, evidence: np.ndarray, num_steps: int) -> np.ndarray:
        """Update messages given external `evidence`, and return the product of each token's incoming messages."""
        self._evidence = evidence
        for _ in range(num_steps):
            self._from_left[:, 1:] = _normalise(
                self._potentials.T @ (evidence * self._from_left)
            )[:, :-1]
            self._from_right[:, :-1] = _normalise(
                self._potentials @ (evidence * self._from_right)
            )[:, 1:]
            self._from_left[:, self._firsts] = self._from_right[:, self._lasts] = 1
        return self._from_left * self._from_right

    def gradient(self, targets: np.ndarray) -> np.ndarray:
        """Return the gradient for the log-potentials: observed minus expected edge counts for each label pair."""
        left = np.setdiff1d(
            np.arange(targets.shape[1]), self._lasts, assume_unique=True
        )
        forward = (self._evidence * self._from_left)[:, left]
        backward = (self._evidence * self._from_right)[:, left + 1]
        expected = self._potentials * (
            (forward / (forward * (self._potentials @ backward)).sum(0)) @ backward.T
        )
        return targets[:, left] @ targets[:, left + 1].T - expected


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF. `weights` has one row per entry in `known_features` and a final zero row for unknown ones."""

    known_features: pd.Index
    weights: np.ndarray
    between_neighbours: np.ndarray
    between_mentions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        num_labels: int,
        epochs: int = 6,
    ) -> SkipChainCrf:
        """Train on graphs and their token labels, using RMSProp on the approximate likelihood."""
        # Drop features that occur in only a few batches to avoid overfitting.
        features, counts = np.unique_counts(
            np.concatenate([np.unique(graph.features) for graph, _ in batches])
        )
        known_features = pd.Index(
            features[counts >= min(_MIN_BATCHES_WITH_FEATURE, len(batches))]
        )
        parameters = [
            np.zeros((num_rows, num_labels), np.float32)
            for num_rows in (len(known_features) + 1, num_labels, num_labels)
        ]
        model = cls(known_features, *parameters)
        squared_grad_sums = [np.zeros_like(param) for param in parameters]
        examples = [
            (graph, model._rows(graph), np.eye(num_labels, dtype=np.float32)[:, labels])
            for graph, labels in batches
        ]
        for learning_rate, (graph, feature_indices, targets) in zip(
            np.linspace(1, 0.1, len(examples) * epochs), examples * epochs
        ):
            beliefs, linear_chains, skip_chains, mention_indices = model._propagate(
                graph, feature_indices
            )
            errors = np.tile(targets - beliefs, len(feature_indices))
            weight_gradient = np.stack(
                [
                    np.bincount(
                        feature_indices.ravel() % (len(known_features) + 1),
                        e,
                        len(known_features) + 1,
                    )
                    for e in errors
                ],
                1,
            )
            weight_gradient[-1] = 0
            gradients = (
                weight_gradient,
                linear_chains.gradient(targets),
                skip_chains.gradient(targets[:, mention_indices]),
            )
            for param, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2 - squared_grad_sum / 10
                param += learning_rate * gradient / np.sqrt(squared_grad_sum + 0.3)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return self._propagate(graph, self._rows(graph))[0]

    def _rows(self, graph: TokenGraph) -> np.ndarray:
        return self.known_features.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )

    def _propagate(
        self, graph: TokenGraph, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, _Chains, _Chains, np.ndarray]:
        logits = np.ascontiguousarray(
            sum(self.weights.take(indices, 0) for indices in feature_indices).T
        )
        unary = np.exp(np.maximum(logits - logits.max(0), -25))
        evidence = unary.copy()
        linear_chains = _Chains(graph.offsets, self.between_neighbours)
        neighbour_messages = linear_chains.pass_messages(evidence, _NEIGHBOUR_STEPS)

        is_likely_entity = _normalise(unary * neighbour_messages)[0] < 0.5
        keys = graph.mention_keys * np.isin(
            graph.mention_keys, graph.mention_keys[is_likely_entity]
        )
        mention_indices, mention_offsets = _build_mention_chains(keys)
        skip_chains = _Chains(mention_offsets, self.between_mentions)
        for _ in range(_ROUNDS):
            local_beliefs = _normalise(
                unary[:, mention_indices] * neighbour_messages[:, mention_indices]
            )
            evidence[:, mention_indices] = _normalise(
                unary[:, mention_indices]
                * skip_chains.pass_messages(local_beliefs, _MENTION_STEPS)
            )
            neighbour_messages = linear_chains.pass_messages(evidence, _NEIGHBOUR_STEPS)
        return (
            _normalise(evidence * neighbour_messages),
            linear_chains,
            skip_chains,
            mention_indices,
        )


def _build_mention_chains(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens with a repeated non-zero key, grouped by key, and the offsets of the groups."""
    token_indices = np.flatnonzero(keys)
    token_indices = token_indices[np.argsort(keys[token_indices], kind="stable")]
    lengths = np.diff(find_run_offsets(keys[token_indices]))
    return token_indices[np.repeat(lengths > 1, lengths)], lengths_to_offsets(
        lengths[lengths > 1]
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights * (1 / weights.sum(0))
