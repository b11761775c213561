"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from daytally.queries import catalogue
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since one small query leaves most of the cores idle."""
    input_dir, overrides = (
        (data_dir / "sf0.001", {})
        if request.param == "sample"
        else (awkward_dir, LARGE_DATA_SETTINGS)
    )
    cases = (
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    )
    selected_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, str(input_dir)), SQL_STATEMENTS[name], input_dir
        )

    with settings(spark, overrides), ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \| (.*) \|$",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.M,
    )
    assert {
        (name, query.__doc__.splitlines()[0]) for name, query in QUERIES.items()
    } <= set(documented)


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert set(QUERIES) - set(SQL_STATEMENTS) == {
        "approx_distinct_counts",
        "approx_hot_references",
        "approx_order_value_quantiles",
        "approx_orphan_screen",
        "customer_segments",
        "price_imputation",
        "publish_resume",
        "reference_repair_candidates",
        "repeat_order_model",
    }
