"""Tests that results are unchanged when all executor state is lost between two steps of a job."""

from __future__ import annotations

import pytest

from daytally.operators.sequence import number_large_groups
from daytally.plans.profiles import PROFILES, reconcile
from daytally.queries.definitions import FEED_CTE
from daytally.sinks.dated_files import write_dated_files
from daytally.sources.dated_files import DatedFiles
from daytally.sources.tables import read_feed
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    simulate_executor_loss,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("profile", ["all_orders", "item_driven"])
def test_file_reconciliation_recomputes_same_result_with_different_parallelism(
    spark, awkward_dir, tmp_path, profile
):
    batch_dates = write_dated_files(read_feed(spark, str(awkward_dir)), str(tmp_path))
    with reconcile(
        DatedFiles(spark, str(tmp_path)).read(batch_dates), PROFILES[profile]
    ) as result:
        result.messages.count()
        simulate_executor_loss(spark)
        with settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
            assert (
                assert_matches_sql(
                    result.messages, f"{FEED_CTE} FROM {profile}_messages", awkward_dir
                )
                > 0
            )


def test_row_numbering_preserves_range_partitions_after_executor_loss(spark):
    df = spark.range(50_000).selectExpr("0 AS day", "id").repartition(7)
    numbered_df = number_large_groups(df, ["day"], ["id"], "number")
    simulate_executor_loss(spark)
    assert collect_multiset(numbered_df.selectExpr("number - id")) == {(1,): 50_000}
