"""Spend reports by customer, status and item, including trends and reconciliation against control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.quarantine import QuarantinedSummary
from daytally.plans import period
from daytally.queries.definitions import FEED_CTE, normalize_status_sql
from daytally.reports import history, spend
from daytally.session import new_scratch_path
from daytally.sources.tables import read_feed


def summary_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily summaries, quarantining invalid prices so that one bad row does not fail the day's batch."""
    job = QuarantinedSummary(spark, new_scratch_path(spark, "quarantined-summary"))
    job.run(read_feed(spark, folder))
    return job.summaries.read()


SUMMARY_WITH_QUARANTINE_SQL = f"{FEED_CTE} SELECT * FROM all_orders_summary"


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three customer summary profiles and flag mismatches."""
    return spend.compare_profiles(read_feed(spark, folder))


PROFILE_COMPARISON_SQL = f"""{FEED_CTE}
SELECT batch_date, customer_reference, a.order_count AS all_count, a.total_price AS all_total,
    m.order_count AS matched_count, m.total_price AS matched_total, item_count, item_total,
    coalesce(all_count = matched_count AND all_count = item_count
        AND all_total = matched_total AND all_total = item_total, false) AS agree
FROM all_orders_summary a FULL JOIN matched_summary m USING (batch_date, customer_reference)
FULL JOIN (
    SELECT batch_date, customer_reference, count(DISTINCT order_reference) AS item_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS item_total
    FROM credited_items GROUP BY ALL
) USING (batch_date, customer_reference)
"""


def spend_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each day's item total with its reported spend."""
    return spend.compute_control_totals(read_feed(spark, folder))


SPEND_CONTROL_TOTALS_SQL = f"""{FEED_CTE}, counted AS (
    SELECT batch_date, amount, coalesce(amount, 0)::DECIMAL(28, 2) AS price,
        EXISTS (FROM orders o WHERE o.batch_date = i.batch_date AND o.order_reference = i.order_reference) AS has_order,
        (SELECT count(*) FROM listed_orders o
         WHERE o.batch_date = i.batch_date AND o.order_reference = i.order_reference) AS times
    FROM items i
)
SELECT batch_date, count(*) AS item_rows, count(*) - count(amount) AS invalid_prices,
    sum(price)::DECIMAL(28, 2) AS item_total,
    sum(if(has_order, 0, price))::DECIMAL(28, 2) AS orphan_total,
    sum(if(has_order AND times = 0, price, 0))::DECIMAL(28, 2) AS unlisted_total,
    sum(if(times > 0, price, 0))::DECIMAL(28, 2) AS counted_total,
    sum(price * greatest(times - 1, 0))::DECIMAL(28, 2) AS repeat_total,
    (counted_total + repeat_total)::DECIMAL(28, 2) AS reported_total
FROM counted GROUP BY batch_date
"""


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and spend per customer over all days, deduplicating re-sent rows and including late arrivals."""
    return period.period_summary(read_feed(spark, folder))


PERIOD_SUMMARY_SQL = f"""{FEED_CTE}
SELECT customer_reference, count(*) AS order_count, sum(total_price)::DECIMAL(28, 2) AS total_price
FROM order_book SEMI JOIN customers USING (customer_reference) WHERE customer_reference <> '' GROUP BY ALL
"""


def running_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily summaries with rolling 7-day spend, running totals and days since the customer was last active."""
    return spend.compute_running_spend(
        spend.compute_daily_summaries(read_feed(spark, folder))
    )


RUNNING_CUSTOMER_SPEND_SQL = f"""{FEED_CTE}
SELECT d.batch_date, customer_reference, d.order_count, d.total_price,
    (sum(e.total_price) FILTER (d.batch_date - e.batch_date < 7))::DECIMAL(28, 2) AS week_total,
    sum(e.order_count)::BIGINT AS orders_to_date, sum(e.total_price)::DECIMAL(28, 2) AS total_to_date,
    min(nullif(d.batch_date - e.batch_date, 0))::INT AS days_since_previous
FROM all_orders_summary d JOIN all_orders_summary e USING (customer_reference)
WHERE e.batch_date <= d.batch_date
GROUP BY ALL
"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 20 customers by spend and their share of the daily total."""
    return spend.rank_top_spenders(
        spend.compute_daily_summaries(read_feed(spark, folder))
    )


TOP_CUSTOMERS_SQL = f"""{FEED_CTE}
SELECT * EXCLUDE (invalid_prices),
    row_number() OVER (PARTITION BY batch_date ORDER BY total_price DESC, customer_reference)::INT AS place,
    total_price::DOUBLE / nullif(sum(total_price) OVER (PARTITION BY batch_date), 0)::DOUBLE AS spend_share
FROM all_orders_summary QUALIFY place <= 20
"""


def spend_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reported spend by order status and customer status, e.g. cancelled orders from inactive customers."""
    return spend.spend_by_status(read_feed(spark, folder))


SPEND_BY_STATUS_SQL = f"""{FEED_CTE}
SELECT batch_date, {normalize_status_sql("order_status")} AS order_status, {normalize_status_sql("status")} AS customer_status,
    count(DISTINCT o.row_id) AS order_count, count(DISTINCT customer_reference) AS customer_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price
FROM orders o JOIN (
    SELECT * FROM customers QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_date, customer_reference)
) USING (batch_date, customer_reference)
LEFT JOIN items USING (batch_date, order_reference)
GROUP BY 1, 2, 3
"""


def item_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units, spend and refunds by item name over all days."""
    return spend.item_summary(read_feed(spark, folder).items)


ITEM_SUMMARY_SQL = f"""{FEED_CTE}
SELECT coalesce(item_name, '') AS item_name, count(*) AS line_count,
    count(DISTINCT nullif(order_reference, '')) AS order_count, coalesce(sum(units), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refund_total
FROM items GROUP BY 1
"""


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and status, with validity dates for each version."""
    return history.customer_history(read_feed(spark, folder).customers)


CUSTOMER_HISTORY_SQL = f"""{FEED_CTE}, daily AS (
    SELECT customer_reference, batch_date,
        arg_max([coalesce(first_name, ''), coalesce(last_name, ''), coalesce(status, '')], row_id) AS state
    FROM customers WHERE customer_reference <> '' GROUP BY ALL
), versions AS (
    SELECT customer_reference, (row_number() OVER by_day)::INT AS version_no, state[1] AS first_name,
        state[2] AS last_name, state[3] AS status, batch_date AS valid_from, lead(batch_date) OVER by_day AS valid_to
    FROM (
        SELECT * FROM daily
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_reference ORDER BY batch_date)
    )
    WINDOW by_day AS (PARTITION BY customer_reference ORDER BY batch_date)
)
SELECT v.*, count(*) AS days_listed FROM versions v JOIN daily USING (customer_reference)
WHERE batch_date >= valid_from AND (valid_to IS NULL OR batch_date < valid_to)
GROUP BY ALL
"""
