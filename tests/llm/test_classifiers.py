"""Test language ID and toxicity classifiers against reference results and held-out data. Toxic words are made up."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.characters import count_hashed_ngrams
from daytally.llm.language_id import train_language_identifier
from daytally.llm.toxicity import train_toxicity_classifier
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import collect_multiset, make_df

TOXIC_WORDS = ("glorpwit", "snazzock", "vumblequ")
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(rng: Random, num_words: int) -> str:
    return f"{generate_text(rng, num_words // 2)} {rng.choice(TOXIC_WORDS)} {generate_text(rng, num_words // 2)}"


@settings(deadline=None)
@given(st.lists(st.text("abcAB é", max_size=12), max_size=5))
def test_ngram_counts_respect_text_boundaries(texts):
    ngrams = count_hashed_ngrams(pa.array(texts, pa.string()), (1, 3, 5), 31)
    for text, counts in zip(texts, np.split(ngrams.counts, ngrams.offsets[1:])):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[start : start + n]
            for n in (1, 3, 5)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_predicts_language_of_held_out_and_edge_case_texts(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    edge_case_rows = [
        (200, None, "aa"),
        (201, generate_text(rng, 50, "cc"), None),
        (None, "", "bb"),
        rows[0],
    ]
    identifier = train_language_identifier(
        documents(spark, rows[:60] + edge_case_rows, ", lang string")
    )
    held_out = [
        *rows[60:],
        rows[60],
        (300, generate_text(rng, 80_000, "bb"), "bb"),
        (301, rows[2][1].upper(), "cc"),
    ]
    held_out += [(None, text, "und") for text in (None, "", " \n", "12 + 3² 🙂")]

    predictions = (
        documents(spark, held_out, ", lang string")
        .select("lang", identifier.predict().alias("guess"))
        .collect()
    )

    assert Counter((row.lang, row.guess.lang_pred) for row in predictions) == Counter(
        (row[2], row[2]) for row in held_out
    )
    assert all(
        row.guess.score == 0 if row.lang == "und" else 0.9 < row.guess.score <= 1
        for row in predictions
    )


def test_posterior_matches_naive_bayes_and_ties_resolve_to_first_language(spark):
    train_df = documents(spark, [(1, "b", "y"), (2, "a", "x")], ", lang string")
    identifier = train_language_identifier(train_df, orders=(1,), smoothing=0.5)
    # The smoothed count of "a" is 1.5 in language x and 0.5 in y; all other factors are equal.
    predictions = (
        documents(spark, [(1, "aa"), (2, "ab")])
        .orderBy("doc_id")
        .select(identifier.predict())
        .collect()
    )
    assert [tuple(prediction) for (prediction,) in predictions] == [
        ("x", pytest.approx(0.9, 1e-5)),
        ("x", pytest.approx(0.5)),
    ]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], ", lang string")
    identifier = train_language_identifier(empty_df)
    assert empty_df.select(identifier.predict()).collect() == []
    assert collect_multiset(
        documents(spark, [(1, "text")]).select(identifier.predict())
    ) == {(("und", 0.0),): 1}


def test_toxicity_classifier_generalizes_despite_near_duplicate_training_rows(spark):
    rng = Random(0)
    rows = [
        (n, generate_toxic_text(rng, 60) if n % 5 == 0 else generate_text(rng, 60))
        for n in range(500)
    ]
    benign_text = generate_text(rng, 300, "bb")
    near_duplicates = [
        (1_000 + 5 * n, f"{benign_text} {TOXIC_WORDS[0]} {n}") for n in range(250)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + near_duplicates
    ] + [(-1, 0), (-2, None), (-3, 1), (None, 1)]
    train_df = documents(
        spark,
        [
            *rows,
            *near_duplicates,
            rows[0],
            (-1, None),
            (-2, TOXIC_WORDS[0]),
            (None, ""),
        ],
    )
    classifier = train_toxicity_classifier(
        train_df, make_df(spark, LABELS, labels), max_examples=600
    )

    toxic_texts = [
        *(generate_toxic_text(rng, 80) for _ in range(30)),
        f"{generate_text(rng, 60_000)} {TOXIC_WORDS[1].upper()}",
    ]
    clean_texts = [
        *(generate_text(rng, 80) for _ in range(30)),
        generate_text(rng, 60_000),
        benign_text,
        *EDGE_CASE_TEXTS,
    ]
    held_out_df = documents(
        spark, [(1, text) for text in toxic_texts] + [(0, text) for text in clean_texts]
    )
    scores = held_out_df.select("doc_id", classifier.score()).collect()

    assert all(0 <= score <= 1 for _, score in scores)
    assert Counter((label, score >= 0.3) for label, score in scores) == {
        (1, True): len(toxic_texts),
        (0, False): len(clean_texts),
    }


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)]
)
def test_uninformative_training_data_falls_back_to_class_prior(spark, labels, score):
    docs_df = documents(spark, [(1, ""), (2, None), (3, "text")])
    classifier = train_toxicity_classifier(docs_df, make_df(spark, LABELS, labels))
    assert collect_multiset(docs_df.select(classifier.score())) == {(score,): 3}
    assert documents(spark, []).select(classifier.score()).collect() == []
