"""Tests that compare sketches with exact results, and models with holdout data or a brute-force fit."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean, median
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daytally.models.prices import impute_prices
from daytally.models.repeat_orders import repeat_order_forecast
from daytally.models.segments import customer_segments
from daytally.queries import estimates, quality
from daytally.queries.definitions import FEED_CTE
from daytally.sources.tables import read_feed
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    day,
    edit_distance,
    make_feed,
    make_df,
    to_money,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir / "sf0.01" if request.param == "sample" else awkward_dir


@pytest.fixture(params=["sample", "awkward"])
def sketched_folder(request, data_dir, awkward_dir):
    """Return the dataset for sketch tests. Sketches are exact on small inputs, so the sample exceeds their capacity."""
    return data_dir / "sf0.1" if request.param == "sample" else awkward_dir


def run_feed_query(folder, query: str) -> list[tuple]:
    return connect_duckdb(folder).sql(f"{FEED_CTE} {query}").fetchall()


def test_distinct_counts_are_within_five_percent(spark, sketched_folder):
    exact = run_feed_query(
        sketched_folder,
        """SELECT d.batch_date, span, count(*), count(DISTINCT nullif(customer_reference, '')),
            count(DISTINCT nullif(order_reference, ''))
        FROM (SELECT DISTINCT batch_date FROM orders) d,
            (VALUES ('day', 0), ('week', 6), ('to_date', 999)) s(span, back)
        JOIN orders o ON d.batch_date - o.batch_date BETWEEN 0 AND back GROUP BY ALL""",
    )
    estimated = estimates.approx_distinct_counts(spark, str(sketched_folder)).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, sketched_folder):
    totals_sql = "SELECT batch_date, coalesce(sum(amount), 0) AS total FROM items WHERE order_reference <> ''"
    daily_sql = f"SELECT batch_date, list_sort(list(total)) FROM ({totals_sql} GROUP BY 1, order_reference) GROUP BY 1"
    values = dict(run_feed_query(sketched_folder, daily_sql))
    rows = estimates.approx_order_value_quantiles(spark, str(sketched_folder)).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(values, (50, 90, 99)))
    for batch_date, percentile, count, value in rows:
        min_rank = bisect_left(values[batch_date], value) + 1
        max_rank = bisect_right(values[batch_date], value)
        tolerance = 0.005 * count + 1
        assert count == len(values[batch_date]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_references_include_all_frequent_values_and_exclude_rare_values(
    spark, sketched_folder
):
    reported = estimates.approx_hot_references(spark, str(sketched_folder)).collect()
    for table, column in (
        ("orders", "customer_reference"),
        ("items", "order_reference"),
        ("items", "item_name"),
    ):
        exact = run_feed_query(
            sketched_folder,
            f"SELECT coalesce({column}, ''), count(*) FROM {table} GROUP BY 1",
        )
        counts = Counter(dict(exact))
        total = counts.total()
        hot_rows = [row for row in reported if row.column_name == column]
        assert {row.value for row in hot_rows} >= {
            value for value, count in counts.items() if count > 0.002 * total
        }
        for _, value, estimate, table_rows in hot_rows:
            assert table_rows == total and counts[value] >= 0.001 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_approx_orphan_screen_matches_exact_orphans(spark, sketched_folder):
    query = "SELECT batch_date, order_reference, count(*) FROM all_errors WHERE rule = 'unknown_order' GROUP BY ALL"
    exact = set(run_feed_query(sketched_folder, query))
    assert (
        set(
            collect_multiset(
                estimates.approx_orphan_screen(spark, str(sketched_folder))
            )
        )
        == exact
    )


def test_repair_candidates_are_all_known_customers_within_one_edit(spark, folder):
    customers_by_date = defaultdict(list)
    for batch_date, customer in run_feed_query(
        folder, "SELECT DISTINCT batch_date, customer_reference FROM customers"
    ):
        customers_by_date[batch_date].append(customer)
    unknown_customers_sql = """SELECT batch_date, customer_reference, count(*) FROM all_errors
        WHERE rule = 'unknown_customer' GROUP BY ALL"""
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    expected = Counter()
    for batch_date, customer, row_count in run_feed_query(
        folder, unknown_customers_sql
    ):
        for candidate in customers_by_date[batch_date]:
            customer_key, candidate_key = (
                text.strip(" ").translate(lowercase_map)
                for text in (customer, candidate)
            )
            if (
                customer_key
                and candidate_key
                and edit_distance(customer_key, candidate_key) <= 1
            ):
                expected[
                    batch_date,
                    customer,
                    candidate,
                    edit_distance(customer_key, candidate_key),
                    row_count,
                ] += 1
    assert (
        expected
        and collect_multiset(quality.reference_repair_candidates(spark, str(folder)))
        == expected
    )


def squared_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances from each point to all centroids and to its assigned centroid."""
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances, distances[np.arange(len(points)), cluster_indices]


def reference_k_means_inertia(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(100):
        labels = squared_distances(points, labels)[0].argmin(axis=1)
    return squared_distances(points, labels)[1].sum()


def test_segment_inertia_is_close_to_best_of_ten_reference_fits(spark, folder):
    segments_df = estimates.customer_segments(spark, str(folder))
    totals_sql = f"""{FEED_CTE} SELECT customer_reference, sum(order_count)::BIGINT AS order_count,
        sum(total_price) AS total_price, max(max(batch_date)) OVER () - max(batch_date) AS idle_days
        FROM all_orders_summary GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), totals_sql, folder)

    rows = segments_df.collect()
    features = np.array(
        [
            (
                math.log1p(row.order_count),
                math.log1p(max(row.total_price, 0)),
                row.idle_days,
            )
            for row in rows
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    distances, assigned_distances = squared_distances(points, labels)
    assert set(labels) == {1, 2, 3, 4, 5}
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 1.25 * min(
        reference_k_means_inertia(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("order_counts", [[], [1], [2, 2, 2], [1, 9], [1, 9, 9, 80]])
def test_fewer_than_five_distinct_feature_vectors_get_one_segment_each(
    spark, order_counts
):
    schema = "batch_date date, customer_reference string, order_count bigint, total_price decimal(28,2)"
    daily_df = make_df(
        spark,
        schema,
        [
            (day(0), f"c{n}", count, to_money(-5))
            for n, count in enumerate(order_counts)
        ],
    )
    assignments = collect_multiset(
        customer_segments(daily_df, starts=1), "order_count", "segment"
    )
    assert assignments.total() == len(order_counts)
    assert sorted(segment for _, segment in assignments) == list(
        range(1, len(set(order_counts)) + 1)
    )


def test_invalid_prices_and_holdout_rows_get_positive_predictions(spark, folder):
    imputed_df = estimates.price_imputation(spark, str(folder))
    expected_sql = f"""{FEED_CTE} SELECT row_id, batch_date, if(amount IS NULL, 'imputed', 'holdout') AS role,
        amount AS actual_price FROM items WHERE amount IS NULL OR batch_date = (SELECT max(batch_date) FROM items)"""
    assert_matches_sql(imputed_df.drop("predicted_price"), expected_sql, folder)
    assert all(
        0 < price < math.inf
        for (price,) in collect_multiset(imputed_df, "predicted_price")
    )


def test_price_model_outperforms_item_median_baseline_on_holdout(spark, data_dir):
    folder = data_dir / "sf0.01"
    items = run_feed_query(
        folder,
        "SELECT row_id, batch_date, item_name, amount::DOUBLE FROM items WHERE amount > 0",
    )
    holdout_date = max(batch_date for _, batch_date, _, _ in items)
    training = defaultdict(list)
    for _, batch_date, name, price in items:
        if batch_date < holdout_date:
            training[name].append(price)
    all_prices = [price for prices in training.values() for price in prices]
    predictions = dict(
        estimates.price_imputation(spark, str(folder))
        .select("row_id", "predicted_price")
        .collect()
    )

    holdout = [row for row in items if row[1] == holdout_date]
    model_error = fmean(
        abs(math.log(predictions[row_id] / price)) for row_id, _, _, price in holdout
    )
    median_error = fmean(
        abs(math.log(median(training[name] or all_prices) / price))
        for _, _, name, price in holdout
    )
    assert model_error < median_error / 2


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        (
            "jar,1,4\njar,1,4\njar,1,400\njar,2,8\njar,3,12\njar,1,4\njar,1,4",
            [20, 4, 20],
        ),
        ("jar,1,4\njar,1,4\njar,1,4\njar,2,4\njar,3,4", [4, 4, 4]),
        ("jar,1,-4", [None, None, None]),
    ],
    ids=["priced_per_unit", "flat_price", "nothing_to_learn"],
)
def test_price_model_distinguishes_per_unit_from_flat_pricing(spark, history, expected):
    header = "item_name,quantity,total_price\n"
    batches = {
        day(0): {"items": header + history},
        day(1): {"items": header + "jar,5 pcs,999\njar,,\nunseen,5,"},
    }
    rows = sorted(impute_prices(make_feed(spark, batches).items).collect())
    assert [row.predicted_price for row in rows] == pytest.approx(expected)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_repeat_forecast_covers_all_customers_known_at_cutoff(spark, folder):
    forecast_df = estimates.repeat_order_model(spark, str(folder))
    expected_sql = f"""{FEED_CTE} SELECT customer_reference, count(*) FILTER (batch_date <= cutoff) AS past_orders,
        bool_or(batch_date > cutoff) AS ordered_again FROM orders, (SELECT max(batch_date) - 7 AS cutoff FROM orders)
        WHERE customer_reference <> '' GROUP BY 1 HAVING past_orders > 0"""
    assert_matches_sql(forecast_df.drop("probability"), expected_sql, folder)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_multiset(forecast_df, "probability")
    )


def test_repeat_forecast_is_accurate_without_data_leakage(spark, data_dir):
    orders_df = read_feed(spark, str(data_dir / "sf0.01")).orders
    forecast = repeat_order_forecast(orders_df).orderBy("customer_reference").toPandas()
    labels = forecast.ordered_again
    assert (
        compute_roc_auc(forecast.probability, labels)
        >= compute_roc_auc(forecast.past_orders, labels) - 0.03
    )
    assert ((forecast.probability - labels) ** 2).mean() < 0.25

    is_holdout = F.col("batch_date") > F.date_sub(
        F.lit(orders_df.agg(F.max("batch_date")).first()[0]), 7
    )
    masked_df = orders_df.withColumn(
        "customer_reference",
        F.when(is_holdout, "").otherwise(F.col("customer_reference")),
    )
    masked_forecast = (
        repeat_order_forecast(masked_df).orderBy("customer_reference").toPandas()
    )
    assert list(masked_forecast.probability) == pytest.approx(
        list(forecast.probability), abs=1e-9
    )
