"""Test that packing is lossless and contiguous, and check its optimality bounds against exhaustive search."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas import DataFrame

from daytally.llm.bin_packing import best_fit_decreasing, lower_bound
from daytally.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from daytally.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    as_uint32,
    documents,
    reference_token_ids,
    generate_edge_case_corpus,
    with_conflicting_columns,
)
from tests.support import make_df

TOKENIZER = "byte_bpe_50k.json"


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def assert_contiguous(packed_pdf: DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values("offset")
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (end_offsets == sorted_pdf.offset + sorted_pdf.length).all() and (
        end_offsets <= capacity
    ).all()


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=7), st.just(size)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    lengths = np.array(case[0], int)
    capacity = case[1]
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert (loads <= capacity).all()
    assert (
        -(-lengths.sum() // capacity)
        <= lower_bound(lengths, capacity)
        <= compute_min_bins(*case)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 51), 100) == 10
    assert lower_bound(np.full(10, 34), 100) == 5


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_exchange_reduces_sequence_count_and_preserves_rows(spark):
    rng = Random(0)
    lengths = [rng.randint(20, 55) for _ in range(600)]
    pieces_df = with_conflicting_columns(make_df(spark, "length int", zip(lengths)))

    baseline_pdf, exchanged_pdf = (
        pack_pieces(pieces_df, 100, 40, max_exchanges).toPandas()
        for max_exchanges in (0, 2)
    )

    assert (
        baseline_pdf.gap.max() > 0
        and exchanged_pdf.sequence_id.nunique() < baseline_pdf.sequence_id.nunique()
    )
    assert Counter(exchanged_pdf.length) == Counter(lengths) and set(
        exchanged_pdf.key
    ) == {"clash"}
    assert_contiguous(exchanged_pdf, 100)
    for _, partition in exchanged_pdf.groupby("partition"):
        assert set(partition.gap) == {
            partition.sequence_id.nunique()
            - lower_bound(partition.length.to_numpy(), 100)
        }


@pytest.mark.parametrize(
    "rows",
    [[*generate_edge_case_corpus(), (-99, " a" * 63), (-98, " a" * 127)], []],
    ids=["odd", "empty"],
)
def test_packs_every_token_exactly_once(spark, rows):
    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(TOKENIZER, text, 2)
        for piece_index, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[
                doc_id,
                piece_index,
                max(end - 64, 0),
                as_uint32(ids[max(end - 64, 0) : end]),
            ] += 1

    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 2, 64
        ),
        64,
    )
    pieces_pdf = packed_df.toPandas()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    assert_contiguous(pieces_pdf, 64)
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces_pdf.itertuples()
    )


@pytest.mark.parametrize("length", [None, 11])
def test_raises_on_null_or_oversized_piece_length(spark, length):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(make_df(spark, "length int", [(length,)]), 10)
