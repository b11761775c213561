"""Tests for the cost of numbering a run's messages, and that the optimizations leave the messages unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daytally.jobs.daily import DailyJob
from daytally.operators import keyed
from daytally.plans import validation
from daytally.plans.books import JoinedFeedAggregates
from daytally.sources.dated_files import DatedFiles
from daytally.sources.tables import read_feed
from tests.support import (
    DAY,
    EDGE_BATCH,
    collect_multiset,
    day,
    count_shuffled_or_written_rows,
    settings,
    edge_batch_with_item,
    write_batch,
)


def test_ordered_run_does_not_shuffle_items_of_valid_orders(spark, tmp_path):
    write_batch(
        tmp_path / "in", DAY, edge_batch_with_item("\n".join(["8,o1,H,1,1"] * 5_000))
    )
    write_batch(tmp_path / "in", day(1), EDGE_BATCH)
    job = DailyJob(
        DatedFiles(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        ordered=True,
        write_json=False,
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_or_written_rows(spark, lambda: job.run_days([DAY, day(1)]))
            < 500
        )

    first_run_ids = collect_multiset(job.outbox.read(), "message_id")
    job.run(DAY)
    assert (
        len(first_run_ids + collect_multiset(job.outbox.read([DAY]), "message_id"))
        == 21
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rules",
    [validation.REFERENTIAL_RULES, validation.ALL_RULES],
    ids=["referential", "all"],
)
def test_errors_traced_from_aggregates_match_row_level_errors(
    spark, awkward_dir, rules
):
    feed = read_feed(spark, str(awkward_dir))
    expected = collect_multiset(validation.find_errors_with_row_ids(feed, rules))
    assert expected
    assert (
        collect_multiset(
            validation.trace_errors_from_aggregates(
                feed, JoinedFeedAggregates(feed, order_fields=["row_id"]), rules
            )
        )
        == expected
    )


@pytest.mark.parametrize(("words", "max_others"), [(1, 19_000), (200, 400)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, max_others
):
    df = spark.range(20_000).select(
        F.col("id").cast("string"), (F.col("id") % 20 == 0).alias("wanted")
    )
    passed_counts = collect_multiset(
        keyed.bloom_filter_by_keys(df, df.filter("wanted"), ["id"], words), "wanted"
    )
    assert passed_counts[True,] == 1_000
    assert passed_counts[False,] <= max_others
