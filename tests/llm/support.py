"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daytally.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "re", "he", "in", "ed"],
    "bb": ["sch", "ü", "ung", "ei", "ß", "ge", "keit", "zu"],
    "cc": ["ка", "ло", "ми", "ст", "ро", "ны", "ва", "те"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS ",
    "It's they're I'll 'd ''s  's\n\n\n x  y 　z\x1c1,000.50, a.b,c.",
    "é É İ ΟΔΟΣ. ẞ 漢字 🙂🙂 \U0001d7d8² \x00 ﻿ <|endoftext|> <|startoftext|>",
    "a" * 3_000 + " " * 500 + "-=" * 700,
]

# Extra columns whose names collide with the operators' intermediate columns.
_CONFLICTING_COLUMNS = "score key row node ids length fingerprint toxic count word offset digest group tile spans repeat".split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(("", "", "", "", ",", ".", ".\n")) for word in words
    ).capitalize()


def generate_edge_case_corpus(
    ordinary: int = 40, long_text_words: int = 60_000
) -> list[tuple[int, str | None]]:
    """Generate ordinary texts, edge cases, one long text and a duplicate row, with IDs in random order."""
    rng = Random(1)
    texts = [
        *(generate_text(rng, rng.randint(1, 400)) for _ in range(ordinary)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, long_text_words),
    ]
    rows = list(zip(rng.sample(range(-50, 10**6), len(texts)), texts, strict=True))
    return [*rows, rows[0]]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, and the extra and conflicting columns, in at most three partitions."""
    return with_conflicting_columns(
        make_df(
            spark, f"doc_id bigint, text string {extra_columns_ddl}", rows
        ).coalesce(3)
    )


def embeddings(
    spark: SparkSession, vectors: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in vectors
    ]
    return with_conflicting_columns(
        make_df(
            spark, f"vec_id bigint, embedding array<{element_type}>", rows
        ).coalesce(3)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours: dict[int, set[int]] = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *_load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def as_uint32(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
