"""Test that multi-stage operators return the same rows when all executor state is lost between stages."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import pytest

from daytally.llm.lm_scoring import train_language_model
from daytally.llm.packing import pack_pieces
from daytally.llm.simhash import simhash_classes
from tests.llm.support import documents, generate_text
from tests.support import collect_multiset, simulate_executor_loss

OPERATORS = {
    "simhash": simhash_classes,
    "packing": lambda df: pack_pieces(
        df.selectExpr("doc_id", "length(text) % 50 + 9 AS length"), 100, 40, 1
    ),
    "lm_scoring": lambda df: train_language_model(df, rounds=1, frequent_words=20)
    .score(df)
    .select("n_known"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_executor_loss_after_each_checkpoint_and_before_collect(
    spark, name
):
    docs_df = documents(
        spark, [(n, generate_text(Random(n % 90), 30)) for n in range(120)]
    )
    original_checkpoint = type(docs_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with patch.object(type(docs_df), "checkpoint", checkpoint_with_executor_loss):
        recovered_df = OPERATORS[name](docs_df)
    recovered_df.collect()
    simulate_executor_loss(spark)
    assert collect_multiset(recovered_df) == collect_multiset(OPERATORS[name](docs_df))
