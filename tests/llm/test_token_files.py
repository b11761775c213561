"""Lossless round-trip tests for the range coder and token files. Block corruption is simulated."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from daytally.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from daytally.llm.token_files import read_token_files, write_token_files
from daytally.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    as_uint32,
    documents,
    reference_token_ids,
    generate_edge_case_corpus,
)

WORD_BPE = "word_bpe_49k.json"
RANDOM = np.random.default_rng(0)


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(encode_blocks([ids], 50_000)[0]) / len(ids)


@pytest.fixture(scope="module", params=[WORD_BPE, "byte_bpe_50k.json"])
def named_tokenizer(request):
    return request.param, DocumentTokenizer(
        Tokenizer.from_file(resolve_tokenizer_path(request.param)).to_str(), end_id=1
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\n\t \u0085　.,'!×÷~stÉéΣİ́a1<|>", max_size=30) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]] == [
        reference_token_ids(name, text, 1) for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = DocumentTokenizer(hf_tokenizer.to_str(), end_id=1).encode(
        pa.array(["one, two.\nthree"])
    )
    assert ids.tolist() == [*hf_tokenizer.encode("one, two.\nthree").ids, 1]


@pytest.mark.parametrize(
    ("vocabulary_size", "longest"),
    [(1, 200), (3, 2**14), (49_408, 3_000), (2**22, 600)],
)
def test_blocks_of_varying_length_round_trip_independently(vocabulary_size, longest):
    blocks = [
        RANDOM.integers(0, vocabulary_size, length)
        for length in (1, 2, 63, 64, 129, longest)
    ]
    blocks += [
        np.full(longest, vocabulary_size - 1),
        RANDOM.zipf(1.3, longest) % vocabulary_size,
    ]
    encoded = encode_blocks(blocks, vocabulary_size)
    assert [ids.tolist() for ids in decode_blocks(encoded[::-1])] == [
        ids.tolist() for ids in blocks[::-1]
    ]
    assert decode_blocks(encoded[4:5])[0].tolist() == blocks[4].tolist()


def test_each_context_order_improves_compression():
    low_cardinality = RANDOM.choice(np.arange(40_000, 40_004), 4_096)
    cycle = np.resize(np.arange(30_000, 30_100), 4_096)
    # Every other ID is 7, which has 50 possible successors. Only order 2 can encode those in under log2(50) bits each.
    interleaved = np.where(np.arange(4_096) % 2, cycle, 7)
    assert bits_per_id(low_cardinality) < 5
    assert bits_per_id(cycle) < 1
    assert bits_per_id(interleaved) < np.log2(50) / 4


def test_detects_corrupt_blocks():
    [block] = encode_blocks([RANDOM.zipf(1.3, 300) % 50_000], 50_000)
    bit_flipped = [
        block[:pos] + bytes([block[pos] ^ 0x10]) + block[pos + 1 :]
        for pos in (0, 3, 5, 9, 12, 100)
    ]
    for corrupt_block in (*bit_flipped, block[:-30], block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_blocks([block, corrupt_block])


@pytest.mark.parametrize(
    "ids",
    [[], [-1], [10], [0] * (2**14 + 1)],
    ids=["empty", "negative", "large", "long"],
)
def test_rejects_invalid_blocks(ids):
    with pytest.raises(ValueError, match="A block must hold"):
        encode_blocks([np.array(ids)], 10)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows", [[(None, "no id"), *generate_edge_case_corpus()], []], ids=["odd", "empty"]
)
def test_documents_round_trip_across_multiple_files_in_doc_id_order(
    spark, tmp_path, rows
):
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(WORD_BPE),
        end_id=1,
        block_size=200,
    )

    sorted_rows = rows[:1] + sorted(rows[1:])
    ids = [reference_token_ids(WORD_BPE, text, 1) for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
    )
    actual = Counter(
        (tuple(row[:3]), bytes(row.ids))
        for row in read_token_files(spark, path).collect()
    )
    assert actual == Counter(zip(expected, map(as_uint32, ids)))
    assert len(list(tmp_path.glob("tokens/*.parquet"))) == (8 if rows else 1)
