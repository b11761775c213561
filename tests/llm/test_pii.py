"""Test PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.pii import train_pii_tagger
from daytally.llm.pii_patterns import pattern_spans
from daytally.llm.skip_chain import SkipChainCrf, TokenGraph
from tests.llm.support import documents, generate_edge_case_corpus, generate_text
from tests.support import collect_multiset

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"ab_@@...--++  (01é",
    "255",
    "256",
    "007",
    "1.2.3",
    "x.org",
    CARD_NUMBER,
    "+1 (017) 555-0199",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + index % 2))
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (pii_type, *m.span())
        for pii_type, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(documents(spark, generate_edge_case_corpus(ordinary=150)))


def extract_pii(tagger, *texts: str) -> list[list[tuple[str, str]]]:
    spans_per_text = tagger.find(pa.array(texts))
    return [
        [(pii_type, text[start:end]) for pii_type, start, end in spans]
        for text, spans in zip(texts, spans_per_text, strict=True)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_long_character_runs_avoid_quadratic_time_and_overflow():
    text = "a" * 10**6 + "@ " + "9" * 10**5 + ".1.1.1 x " + "0" * 10**5 + "1.1.1.1"
    assert pattern_spans(text) == [("ip", len(text) - 10**5 - 7, len(text))]


def test_skip_edges_propagate_labels_only_within_a_document(tagger):
    filler = generate_text(Random(5), 3_000)
    text_with_full_name = (
        f"we met Dr. Amara Okafor there. {filler} and later Okafor left."
    )
    unrelated_text = "and later Okafor left, and Okafor came back to New York in 2019 with 1200 others."
    linear_chain_tagger = replace(
        tagger, crf=replace(tagger.crf, between_mentions=np.zeros((4, 4), np.float32))
    )

    assert extract_pii(tagger, text_with_full_name, unrelated_text) == [
        [("name", "Amara Okafor"), ("name", "Okafor")],
        [],
    ]
    assert ("name", "Okafor") not in extract_pii(
        linear_chain_tagger, text_with_full_name
    )[0]


def test_tags_numbers_by_context(tagger):
    phone_text = "please call me at 555-0199 tomorrow, and if nobody answers try 555-0199 again. Order 123-4567 is out."
    account_text = (
        "the account number 12345678 was closed, so write to a@b.org about it"
    )
    assert extract_pii(tagger, phone_text, account_text) == [
        [("contact", "555-0199"), ("contact", "555-0199")],
        [("email", "a@b.org"), ("account", "12345678")],
    ]


def test_splits_adjacent_numbers_and_leaves_words_between_matches_untagged(tagger):
    adjacent_numbers = "so +1 (017) 555-0199 4111111111111111 it is"
    separated_matches = "it is 10.0.0.1 or a@b.org now"
    assert pattern_spans(adjacent_numbers) == []
    assert extract_pii(tagger, adjacent_numbers, separated_matches) == [
        [("contact", "+1 (017) 555-0199"), ("account", "4111111111111111")],
        [("email", "a@b.org"), ("ip", "10.0.0.1")],
    ]


def test_spans_use_code_point_offsets_and_texts_without_pii_are_unchanged(
    spark, tagger
):
    pii_text = f"🙂 é a.1@x.example.com and 10.0.0.1 and {CARD_NUMBER} or 1.2.3.4@x.org"
    clean_rows = generate_edge_case_corpus()
    rows = (
        documents(spark, [*clean_rows, (None, pii_text)])
        .select("text", tagger.spans(), tagger.redacted())
        .collect()
    )

    assert len(rows) == len(clean_rows) + 1
    [(_, spans, redacted)] = [row for row in rows if row[1] != [] or row[2] != row[0]]
    assert spans == reference_pii_spans(pii_text) and spans[0] == ("email", 4, 21)
    assert redacted == "🙂 é [EMAIL] and [IP] and [CARD] or [EMAIL]"


def test_trains_usable_tagger_on_empty_input(spark):
    tagger = train_pii_tagger(documents(spark, []))
    assert collect_multiset(documents(spark, []).select(tagger.spans())) == {}
    assert extract_pii(tagger, "", "ask Mrs. Lindqvist about it") == [
        [],
        [("name", "Lindqvist")],
    ]
    assert extract_pii(tagger, "") == extract_pii(tagger, " ") == [[]]


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    unary_weights, transition_weights, skip_weights = (
        0.7 * rng.normal(size=(num_rows, 3)).astype(np.float32)
        for num_rows in (7, 3, 3)
    )
    graph = TokenGraph(
        np.arange(6)[None], np.array([0, 6]), np.array([9, 0, 0, 0, 9, 0])
    )

    exact = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = (
            unary_weights[range(6), labels].sum()
            + transition_weights[labels[:-1], labels[1:]].sum()
            + skip_weights[*labels[[0, 4]]]
        )
        exact[labels, range(6)] += np.exp(score)

    crf = SkipChainCrf(
        pd.Index(range(6)), unary_weights, transition_weights, skip_weights
    )
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(0), abs=0.01)
