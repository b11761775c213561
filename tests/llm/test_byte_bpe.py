"""Test byte-level BPE against tiktoken and its pretokenizer regex."""

from __future__ import annotations

import sys
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import byte_bpe
from daytally.llm.arrays import from_binary
from daytally.llm.characters import CHAR_CLASS_TABLE, LETTER, NUMBER, SPACE, code_points
from daytally.llm.pretokenizer import find_match_starts
from daytally.llm.tokenizing import PieceCache, resolve_tokenizer_path
from tests.llm.support import documents, generate_edge_case_corpus

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TRICKY_TEXTS = st.text("'''   \n\t stremlvdS1².é漢", max_size=30)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.ByteBpe(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(TRICKY_TEXTS, max_size=6))
def test_pretokenizer_matches_regex(texts):
    codepoints, offsets = code_points(pa.array(texts, pa.string()))
    expected = [
        start + match.start()
        for text, start in zip(texts, offsets)
        for match in regex.finditer(PRETOKENIZER_PATTERN, text)
    ]
    assert find_match_starts(codepoints, offsets).tolist() == expected


@pytest.mark.parametrize(
    ("pattern", "kind"), [(r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)]
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert bytes(filter_encoding.encode_ordinary(all_chars)).decode() == "".join(
        map(chr, np.flatnonzero(CHAR_CLASS_TABLE == kind))
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        TRICKY_TEXTS
        | st.text(max_size=40)
        | st.text("abn=", min_size=45, max_size=200),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_round_trips_edge_case_and_empty_dataframes(spark, library):
    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        offsets = accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        return doc_id, tuple(ids), tuple(offsets)[:-1], text.encode()

    path = resolve_tokenizer_path(RANKS_FILE)
    for rows in ([*generate_edge_case_corpus(), (None, "no id")], []):
        decoded_rows = byte_bpe.decode(
            byte_bpe.encode(documents(spark, rows), path), path
        ).collect()
        actual = Counter(
            (row.doc_id, tuple(row.ids), tuple(row.offsets), bytes(row.decoded))
            for row in decoded_rows
        )
        assert actual == Counter(
            build_expected_row(doc_id, text or "") for doc_id, text in rows
        )


def test_decode_accepts_slices_and_returns_null_for_missing_or_unknown_ids(codec):
    [ids], [offsets] = (
        lists.to_pylist() for lists in codec.encode(pa.array(["one two three"]))
    )
    invalid_inputs = [
        (ids[::2], offsets[::2]),
        (ids, offsets[1:]),
        ([10**6], [0]),
        ([-1], [0]),
        ([None], [0]),
        (ids, None),
    ]
    id_lists, offset_lists = (
        pa.array(lists, pa.list_(pa.int32()))
        for lists in zip((ids[1:], offsets[1:]), *invalid_inputs)
    )
    assert codec.decode(id_lists, offset_lists).to_pylist() == [
        b" two three",
        *[None] * len(invalid_inputs),
    ]


def test_cache_encodes_each_piece_once_until_full():
    cache_misses = []

    def encode_first_byte(pieces: pa.Array) -> pa.ListArray:
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[piece[0]] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode_first_byte, max_bytes=60)
    for text in (b"abab", b"bac", b"defgh", b"ah"):
        ids, _ = cache.encode(*from_binary(pa.array([text])), np.arange(len(text)))
        assert bytes(ids.tolist()) == text
    assert b"".join(cache_misses) == b"abcdefghh"
