"""Tests for physical plan properties that cannot be verified from results on small tables."""

from __future__ import annotations

import re

import pytest

from daytally.plans.profiles import PROFILES, reconcile
from daytally.queries import catalogue
from daytally.sources.tables import FeedTables
from tests.support import DAY, get_physical_plan, settings, collect_stage_metrics

QUERIES = catalogue()


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, str(data_dir / "sf0.001"))
        )


@pytest.mark.parametrize(
    "name",
    [
        "compact_messages",
        "profile_comparison",
        "errors_referential",
        "error_trace",
        "error_rates",
        "matched_lines",
        "csv_scan_inferred",
        "reference_repair_candidates",
    ],
)
def test_plan_uses_only_jvm_operators_and_equi_joins(plan_of, name):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast",
        plan_of(name),
    )


def test_summary_prunes_item_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("summary_all_orders")
    assert (
        "ReadSchema: struct<batch_date:date,order_reference:string,total_price:string>"
        in plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(order_reference.*\n.*HashAggregate.*partial_sum\(amount",
        plan,
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 4)


@pytest.mark.parametrize("name", ["error_trace", "error_rates", "errors_item_driven"])
def test_all_item_rules_share_one_scan(plan_of, name):
    assert plan_of(name).count("daily_items.parquet") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("compact_messages", {"items": 1, "orders": 2, "customers": 1}),
        ("ordered_summaries", {"items": 1, "orders": 3, "customers": 1}),
        ("matched_lines", {"items": 2, "orders": 2, "customers": 2}),
        ("approx_orphan_screen", {"items": 1, "orders": 1}),
        ("price_outliers", {"items": 2}),
        ("price_imputation", {"items": 2}),
    ],
)
def test_query_does_not_exceed_expected_table_scans(spark, data_dir, name, passes):
    input_dir = str(data_dir / "sf0.001")
    stages = collect_stage_metrics(
        spark, lambda: QUERIES[name](spark, input_dir).collect()
    )
    max_input_records = sum(
        scan_count * FeedTables(spark, input_dir).frames[entity].count()
        for entity, scan_count in passes.items()
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) <= max_input_records


def test_input_check_validates_files_before_shuffle(plan_of):
    *downstream_stages, scan_stage = plan_of("batch_input_check").split("Exchange")
    assert "file_bytes" not in "".join(downstream_stages) + scan_stage.splitlines()[1]


def test_rule_reads_only_required_tables_and_columns(plan_of):
    assert "daily_orders" not in plan_of("check_negative_price")
    assert "total_price" not in plan_of("check_unknown_order")


@pytest.mark.parametrize(
    "name", ["csv_scan_text", "parse_amount_strict", "filter_negative"]
)
def test_parsing_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["top_customers", "error_audit_sample"])
def test_daily_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*20, Partial", plan_of(name))


def test_batch_date_filter_is_pushed_down_to_scan(spark, data_dir):
    items_df = FeedTables(spark, str(data_dir / "sf0.001")).read([DAY]).items
    assert "EqualTo(batch_date,2024-02-28)" in get_physical_plan(items_df)


@pytest.mark.parametrize("profile", PROFILES)
def test_reconcile_reads_inputs_only_through_cached_aggregates(
    spark, data_dir, profile
):
    with reconcile(
        FeedTables(spark, str(data_dir / "sf0.001")).read([DAY]), PROFILES[profile]
    ) as result:
        assert result.messages.inputFiles() == []
