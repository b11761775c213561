"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each partition and shuffles only the counts. The
log-probability matrix is then broadcast, so scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import sum_per_item
from daytally.llm.characters import (
    CHAR_CLASS_TABLE,
    LETTER,
    code_points,
    count_hashed_ngrams,
)
from daytally.llm.columns import sanitize_text
from daytally.llm.tasks import Batches, apply_text_udf, sum_over_partitions, text_slices

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix (64 MB).
_MAX_CELLS = 2**24


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. `log_likelihood` has one row per hash bucket and one column per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    orders: tuple[int, ...]
    bits: int

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language `lang_pred` and its posterior probability `score`.

        Ties resolve to the language that sorts first. The result is `und` with score 0 if the text is null
        or contains no letters, or if the model has no languages.
        """
        return apply_text_udf(self._predict, "lang_pred string, score double", text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        pred_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = count_hashed_ngrams(texts, self.orders, self.bits)
            log_joint = np.tile(self.log_prior, (len(texts), 1))
            for lang_index, log_probs in enumerate(self.log_likelihood.T):
                log_joint[:, lang_index] += sum_per_item(
                    log_probs.take(ngrams.buckets) * ngrams.counts, ngrams.offsets
                )
            char_codes, offsets = code_points(texts)
            has_letter = sum_per_item(
                CHAR_CLASS_TABLE.take(char_codes) == LETTER, offsets, bool
            )
            pred_indices[has_letter] = log_joint.argmax(1)[has_letter]
            scores[has_letter] = (
                1
                / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)[has_letter]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(pred_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_identifier(
    documents: DataFrame,
    orders: tuple[int, ...] = (1, 2, 3, 4),
    bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of all rows with a non-null `lang`. Rows are not deduplicated.

    Args:
        orders: n-gram lengths.
        bits: hash width, giving `2**bits` buckets. The default supports up to 128 languages.
        smoothing: additive smoothing constant applied to each bucket count.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    max_languages = _MAX_CELLS >> bits
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; use fewer bits."
        )
    languages = list(doc_counts)
    if not languages:
        return LanguageIdentifier([], np.zeros(0), np.zeros((2**bits, 0)), orders, bits)

    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(languages) << bits, np.int64)
        for batch in text_slices(batches):
            ngrams = count_hashed_ngrams(batch["text"], orders, bits)
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                counts,
                np.repeat(lang_indices << bits, np.diff(ngrams.offsets))
                + ngrams.buckets,
                ngrams.counts,
            )
        return counts

    counts = (
        sum_over_partitions(labelled, count_ngrams, len(languages) << bits).reshape(
            len(languages), -1
        )
        + smoothing
    )
    log_likelihood = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).T
    log_prior = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    return LanguageIdentifier(languages, log_prior, log_likelihood, orders, bits)
