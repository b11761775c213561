"""Test token counts against a reference implementation and language model scores on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm.lm_scoring import train_language_model
from daytally.llm.maxent import (
    SUFFIX_SYMBOLS,
    MaxEntModel,
    Tokens,
    Vocabulary,
    init_weights,
    endings,
)
from tests.llm.support import documents, generate_edge_case_corpus


def reference_tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "",
    ]


def generate_trigram_text(rng: Random, matching: bool) -> str:
    """Generate trigrams whose last word depends on the first word but not on the middle one."""
    pair_ids = rng.choices(range(8), k=200)
    return " ".join(
        f"open{n} x{rng.randrange(300)} close{n if matching else (n + 1) % 8}"
        for n in pair_ids
    )


@pytest.mark.usefixtures("as_if_large")
def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unknown_words(spark):
    rows = [*generate_edge_case_corpus(), (None, "no id")]
    train_rows = rows[:20] + rows[40:46] + rows[:1]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)

    model = train_language_model(
        documents(spark, train_rows), rounds=1, frequent_words=50
    )
    scored_rows = model.score(documents(spark, rows)).collect()

    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 0 < len(model.vocabulary.words) <= 50
    assert model.vocabulary.symbol_mass.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + SUFFIX_SYMBOLS)
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        tokens = reference_tokenize(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / denominator) for t in tokens), 1e-12
        )
        assert -math.inf < row.score < 0


def test_skip_gram_features_capture_dependencies_beyond_bigrams(spark):
    rng = Random(0)
    model = train_language_model(
        documents(spark, [(n, generate_trigram_text(rng, True)) for n in range(400)])
    )
    held_out_df = documents(
        spark,
        [(0, generate_trigram_text(rng, True)), (1, generate_trigram_text(rng, False))],
    )

    matched, mismatched = model.score(held_out_df).orderBy("doc_id").collect()

    assert matched.base_score == pytest.approx(mismatched.base_score, rel=0.01)
    assert matched.score > max(matched.base_score, mismatched.score) + 150


def test_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=init_weights(6).shape).astype(np.float32)
    model = MaxEntModel(
        Vocabulary(pa.array([], pa.string()), np.zeros(0), rng.random(1024)), weights
    )
    symbols = np.column_stack(
        [np.tile([5, 600, 7], (1024, 1)), np.arange(1024)]
    ).ravel()
    same_context_tokens = Tokens(
        pa.nulls(4096), np.arange(0, 4097, 4), np.full(4096, -1), symbols
    )
    assert (
        10 ** model.log10_of_symbols(same_context_tokens)[3::4]
    ).sum() == pytest.approx(1, rel=1e-5)


def test_suffix_is_independent_of_adjacent_words():
    words = ["", "a", "ab", "cab", "é", ""]
    assert endings(pa.array(words)).tolist() == [
        endings(pa.array([word]))[0] for word in words
    ]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    [row] = model.score(documents(spark, [(1, "unknown")])).collect()
    assert row == (1, 2, 0, 0, pytest.approx(-2 * math.log10(SUFFIX_SYMBOLS)))
    assert model.score(documents(spark, [])).collect() == []
