"""Language-model scoring with a hashed maximum-entropy model (see `maxent`) trained on the full corpus.

The full word counts stay in a table. Only frequent words are broadcast; each text's rare words are joined
against the table, and their low frequency means no hot keys. In each training round, every task updates the
broadcast weights on its own partition, and the updates are averaged on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import sum_per_item, lengths_to_offsets, to_lists
from daytally.llm.columns import hash_partition_id, select_texts
from daytally.llm.maxent import (
    SUFFIX_SYMBOLS,
    WORD_SYMBOLS,
    MaxEntModel,
    Vocabulary,
    init_weights,
    endings,
    split_into_tokens,
)
from daytally.llm.tasks import (
    Batches,
    once_per_worker,
    stored,
    sum_over_partitions,
    text_slices,
)
from daytally.operators.skew import skew_join

SMOOTHING = 0.1

_SLICE_BYTES = 2**21
_MAX_FREQUENT_WORD_BYTES = 48
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, frequent double, context double, rare_words array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds the `count` of each distinct training `word`; '' is the end-of-text token."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        Tokens are the words plus an end-of-text token, so a null or empty text has one. `n_known` counts tokens
        seen in training. `score` is the model's log10 probability of the text, treating unknown words with the
        same suffix as one word. `base_score` is the unigram log10 probability with add-0.1 smoothing.
        """
        partial_scores = select_texts(documents).mapInArrow(
            _make_partial_scorer(self.vocabulary, self.weights), _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = stored(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            "partial-scores",
        )
        rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
        known_rare = skew_join(
            rare_words, self.counts.select("word", "count"), ["word"], left_id="row"
        ).groupBy("row")
        known_rare = known_rare.agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare"),
        )

        log_numerator = (
            F.col("frequent")
            + F.col("rare")
            + F.col("n_unknown") * math.log10(SMOOTHING)
        )
        log_denominator = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        doc_stats = partial_scores.withColumn(
            "n_not_frequent", F.size("rare_words")
        ).drop("rare_words")
        n_unknown = F.col("n_not_frequent") - F.col("n_rare")
        scores = (
            doc_stats.join(known_rare, "row", "left")
            .fillna(0, ["n_rare", "rare"])
            .withColumn("n_unknown", n_unknown)
        )
        return scores.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"),
            (log_numerator - F.col("n_tokens") * log_denominator).alias("base_score"),
            (log_numerator + F.col("context")).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    rounds: int = 3,
    learning_rate: float = 0.03,
    bits: int = 13,
    frequent_words: int = 2**18,
) -> LanguageModel:
    """Train for one epoch. Rows are not deduplicated, and empty input leaves all words unknown.

    Args:
        rounds: number of splits of the corpus to train on in turn. Task updates are averaged after each.
        learning_rate: step size for the first round. It decays in later rounds.
        bits: hash width, giving `2**bits` weight rows per feature type. The default produces an 8 MB model.
        frequent_words: maximum number of words to broadcast and use as individual features.
    """
    texts = select_texts(documents)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, ending int, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    vocabulary, train_tokens, distinct_tokens = _build_vocabulary(
        counts, frequent_words
    )

    # Each task sends a full-size weight update, so scale the task count to the round's fraction of the corpus.
    num_tasks = max(
        texts.rdd.getNumPartitions() // rounds,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    get_vocabulary = once_per_worker(lambda: vocabulary)
    weights = init_weights(bits)
    for round_index in range(rounds if train_tokens else 0):
        round_texts = (
            texts.filter(hash_partition_id(rounds, "doc_id") == round_index)
            .select("text")
            .coalesce(num_tasks)
        )
        weights = weights + _compute_mean_weight_update(
            round_texts,
            get_vocabulary,
            weights,
            learning_rate / math.sqrt(round_index + 1),
        )
    return LanguageModel(counts, train_tokens, distinct_tokens, vocabulary, weights)


def _count_words(batches: Batches) -> Batches:
    for batch in text_slices(batches, 4 * _SLICE_BYTES):
        words, counts = (
            split_into_tokens(batch["text"]).flatten().value_counts().flatten()
        )
        yield pa.record_batch(
            {"word": words, "ending": endings(words), "count": counts}
        )


def _build_vocabulary(
    counts: DataFrame, frequent_words: int
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary and the total and distinct token counts. A histogram gives the cutoff without a sort."""
    binned = counts.withColumn("level", F.floor(8 * F.log2("count")))
    histogram = binned.groupBy("level", "ending").agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    levels, suffix_ids, word_counts, token_counts = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    min_level = np.count_nonzero(
        np.bincount(levels, word_counts)[::-1].cumsum() > frequent_words
    )
    is_frequent = (F.col("level") >= int(min_level)) & (
        F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    frequent = (
        binned.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    # Each suffix symbol reserves one pseudocount for unknown words with that suffix.
    word_mass = frequent["count"].to_numpy()[:WORD_SYMBOLS] + SMOOTHING
    suffix_mass = (
        np.bincount(suffix_ids, token_counts + SMOOTHING * word_counts, SUFFIX_SYMBOLS)
        + SMOOTHING
    )
    suffix_mass -= np.bincount(
        frequent["ending"].to_numpy()[:WORD_SYMBOLS], word_mass, SUFFIX_SYMBOLS
    )
    symbol_mass = np.concatenate(
        [suffix_mass, word_mass, np.zeros(WORD_SYMBOLS - len(word_mass))]
    )
    vocabulary = Vocabulary(
        frequent["word"].combine_chunks(), frequent["count"].to_numpy(), symbol_mass
    )
    return vocabulary, int(token_counts.sum()), int(word_counts.sum())


def _compute_mean_weight_update(
    texts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    get_initial_weights = once_per_worker(lambda: weights)

    def train_partition(batches: Batches) -> np.ndarray:
        local_weights = get_initial_weights().copy()
        model = MaxEntModel(get_vocabulary(), local_weights)
        for batch in text_slices(batches, _SLICE_BYTES):
            model.learn(get_vocabulary().tokens(batch["text"]), learning_rate)
        # The appended flag sums to the number of tasks that had training data.
        delta = local_weights - get_initial_weights()
        return np.append(delta, delta.any()).astype(np.float16)

    summed = sum_over_partitions(texts, train_partition, weights.size + 1)
    return (summed[:-1] / max(summed[-1], 1)).astype(np.float32).reshape(weights.shape)


def _make_partial_scorer(
    vocabulary: Vocabulary, weights: np.ndarray
) -> Callable[[Batches], Batches]:
    """Build a scorer that computes every term except the rare-word counts, and lists those words for a later join."""
    get_vocab_and_model = once_per_worker(
        lambda: (vocabulary, MaxEntModel(vocabulary, weights))
    )

    def score_batches(batches: Batches) -> Batches:
        worker_vocab, model = get_vocab_and_model()
        log_counts = np.append(np.log10(worker_vocab.counts + SMOOTHING), 0)
        for batch in text_slices(batches, _SLICE_BYTES):
            tokens = worker_vocab.tokens(batch["text"])
            context_scores = model.log10_of_symbols(tokens) - np.log10(
                worker_vocab.symbol_mass[tokens.symbols]
            )
            rare_offsets = lengths_to_offsets(
                sum_per_item(tokens.ranks < 0, tokens.offsets, np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.offsets).astype(np.int64),
                    "frequent": sum_per_item(log_counts[tokens.ranks], tokens.offsets),
                    "context": sum_per_item(context_scores, tokens.offsets),
                    "rare_words": to_lists(
                        tokens.words.filter(tokens.ranks < 0), rare_offsets
                    ),
                }
            )

    return score_batches
