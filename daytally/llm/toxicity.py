"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Features follow Wang and Manning, "Baselines and Bigrams" (ACL 2012): a binary indicator for each n-gram,
multiplied by the log-ratio of its rates in toxic and clean texts. The classifier is a logistic regression
with a sparsity penalty, so that noise does not accumulate over a long clean text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import from_lists, sum_per_item, lengths_to_offsets, to_lists
from daytally.llm.characters import count_hashed_ngrams
from daytally.llm.columns import select_texts
from daytally.llm.logistic import fit_logistic, sigmoid
from daytally.llm.shingles import shingle_hashes
from daytally.llm.tasks import (
    Batches,
    bounded_sample,
    apply_text_udf,
    sum_over_partitions,
    text_slices,
)
from daytally.session import materialize

_NGRAM_ORDERS = (3, 4, 5)
_HASH_BITS = 21
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model. `weights` holds each bucket's log-count ratio times its fitted coefficient."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts have no n-grams, so only the bias applies."""
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        ngrams = count_hashed_ngrams(texts, _NGRAM_ORDERS, _HASH_BITS)
        return pa.array(
            sigmoid(
                self.bias
                + sum_per_item(self.weights.take(ngrams.buckets), ngrams.offsets)
            )
        )


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 2_048,
) -> ToxicityClassifier:
    """Train a classifier on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and labels with a null or unknown `doc_id` are ignored. Duplicates and near-duplicates with the
    same label count once. Every text scores 0 if there are no toxic examples, or 1 if there are only toxic ones.

    Args:
        max_examples: maximum number of labelled rows to sample for training.
        max_features: maximum number of n-gram features. The most discriminative ones are selected.
    """
    examples = materialize(_sample_distinct_examples(documents, labels, max_examples))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    weights = np.zeros(2**_HASH_BITS, np.float32)
    if len(class_counts) < 2:
        return ToxicityClassifier(weights, np.inf if 1 in class_counts else -np.inf)

    examples = examples.coalesce(max(max_examples // _EXAMPLES_PER_TASK, 1))
    clean, toxic = sum_over_partitions(
        examples, _count_texts_per_bucket, 2 << _HASH_BITS
    ).reshape(2, -1)
    buckets, ratios = _select_informative_buckets(clean, toxic, max_features)
    table = _extract_features(examples, buckets).toArrow()
    coefficients, bias = fit_logistic(
        *from_lists(table["features"]), ratios, table["toxic"].to_numpy()
    )
    weights[buckets] = coefficients * ratios
    return ToxicityClassifier(weights, bias)


def _sample_distinct_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate (`toxic`, `text`) rows, so n-grams of heavily duplicated texts do not look predictive."""
    training_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
    )
    training_labels = bounded_sample(
        training_labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1)),
        "doc_id",
        max_examples,
    )
    examples = select_texts(documents).join(F.broadcast(training_labels), "doc_id")
    hashed = examples.withColumn(
        "min_hash", apply_text_udf(_min_hashes, "bigint", "text")
    )
    return (
        hashed.groupBy("min_hash", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("min_hash")
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    hashes_per_text = (
        shingle_hashes(text, 5).view(np.int64)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [hashes.min(initial=2**63 - 1) for hashes in hashes_per_text], pa.int64()
    )


def _count_texts_per_bucket(batches: Batches) -> np.ndarray:
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in text_slices(batches):
        ngrams = count_hashed_ngrams(batch["text"], _NGRAM_ORDERS, _HASH_BITS)
        class_offsets = np.repeat(
            batch["toxic"].to_numpy() << _HASH_BITS, np.diff(ngrams.offsets)
        )
        np.add.at(counts, class_offsets + ngrams.buckets, np.int32(1))
    return counts


def _select_informative_buckets(
    clean: np.ndarray, toxic: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the largest absolute log-count ratios after discounting noise, and their ratios."""
    seen_buckets = np.flatnonzero(clean + toxic)
    clean = clean[seen_buckets]
    toxic = toxic[seen_buckets]
    # Smooth with two pseudo-counts, split in proportion to class size, so rare n-grams favour neither class.
    toxic_prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    clean = clean + 2 * (1 - toxic_prior)
    toxic = toxic + 2 * toxic_prior
    ratios = np.log(toxic / toxic_prior) - np.log(clean / (1 - toxic_prior))
    lower_bounds = np.abs(ratios) - 2 * np.sqrt(1 / toxic + 1 / clean)
    top_indices = np.argsort(-lower_bounds, kind="stable")[
        : min(limit, np.count_nonzero(lower_bounds > 0))
    ]
    return seen_buckets[top_indices], ratios[top_indices]


def _extract_features(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Return each example's label and its active features, as indices into `buckets`."""

    def featurize(batches: Batches) -> Batches:
        bucket_to_index = np.full(2**_HASH_BITS, -1, np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))
        for batch in text_slices(batches):
            ngrams = count_hashed_ngrams(batch["text"], _NGRAM_ORDERS, _HASH_BITS)
            indices = bucket_to_index.take(ngrams.buckets)
            offsets = lengths_to_offsets(
                sum_per_item(indices >= 0, ngrams.offsets, np.int64)
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "features": to_lists(indices[indices >= 0], offsets),
                }
            )

    return examples.mapInArrow(featurize, "toxic int, features array<int>")
