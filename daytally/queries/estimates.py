"""Queries using sketches and ML models. Most results are approximate, so the tests check error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.models import baskets, prices, repeat_orders, segments
from daytally.queries.definitions import FEED_CTE
from daytally.reports import estimates
from daytally.reports.spend import compute_daily_summaries
from daytally.sources.tables import read_feed


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer and order counts per day, per trailing week and to date."""
    return estimates.estimate_distinct_counts(read_feed(spark, folder).orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each day's order values."""
    return estimates.estimate_order_value_percentiles(read_feed(spark, folder))


def approx_hot_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters among customers, orders and items, with estimated row counts."""
    return estimates.find_heavy_hitters(read_feed(spark, folder))


def approx_orphan_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Run a fast, approximate check for orphan items, reading only the reference columns."""
    return estimates.find_orphan_references(read_feed(spark, folder))


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs and triples of items that are frequently ordered together."""
    return baskets.frequent_item_sets(read_feed(spark, folder).items)


FREQUENT_ITEM_SETS_SQL = f"""{FEED_CTE}, contents AS (
    SELECT DISTINCT order_reference, item_name FROM items WHERE order_reference <> '' AND item_name <> ''
), size AS (
    SELECT count(DISTINCT order_reference) AS baskets, greatest(10, baskets / 500) AS needed FROM contents
), singles AS (
    SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY item_name) >= (SELECT needed FROM size)
), pairs AS (
    SELECT order_reference, a.item_name AS item_a, b.item_name AS item_b
    FROM singles a JOIN singles b USING (order_reference) WHERE item_a < item_b
    QUALIFY count(*) OVER (PARTITION BY item_a, item_b) >= (SELECT needed FROM size)
)
SELECT item_a, item_b, item_c, count(*) AS basket_count, count(*) / (SELECT baskets FROM size) AS support
FROM (
    SELECT item_a, item_b, '' AS item_c FROM pairs
    UNION ALL
    SELECT item_a, item_b, item_name FROM pairs JOIN singles USING (order_reference) WHERE item_b < item_name
)
GROUP BY item_a, item_b, item_c HAVING count(*) >= (SELECT needed FROM size)
"""


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by order count, spend and recency."""
    return segments.customer_segments(compute_daily_summaries(read_feed(spark, folder)))


def price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute blank and malformed prices, and predict the last day's valid prices for evaluation."""
    return prices.impute_prices(read_feed(spark, folder).items)


def repeat_order_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of reordering in the last week, with the actual outcome."""
    return repeat_orders.repeat_order_forecast(read_feed(spark, folder).orders)
