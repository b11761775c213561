"""Data quality reports: validation error rates and issues that the validation rules do not cover."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.feed import FIELDS, Feed
from daytally.functions.amounts import (
    PRICE_TYPE,
    TOTAL_TYPE,
    strict_amount,
    usable_quantity,
    sum_integers,
)
from daytally.functions.dates import order_date
from daytally.functions.text import null_to_empty
from daytally.operators.keyed import count_per_key, last_per_key, top_n_per_key
from daytally.operators.reshape import union_by_name
from daytally.operators.sequence import weighted_median_bounds
from daytally.operators.skew import broadcast_if_small
from daytally.plans import lines
from daytally.plans.books import FeedAggregates
from daytally.plans.period import LINE_FIELDS
from daytally.plans.validation import (
    ALL_RULES,
    REFERENTIAL_RULES,
    find_errors_with_row_ids,
)
from daytally.session import materialize

# The field expected to be unique within each entity's daily file.
_UNIQUE_FIELD = {"customers": "customer_reference", "orders": "order_reference"}
_CENT = Decimal("0.01")


def error_rates(feed: Feed, lookback_days: int = 7) -> DataFrame:
    """Return rows checked, error count, error rate and the prior `lookback_days` days' rate per day and rule."""
    aggregates = FeedAggregates(feed)
    sources = {
        "orders": (aggregates.checked_orders, F.lit(1)),
        "items": (aggregates.credited_items, F.col("item_rows")),
    }
    entity_counts = (
        df.select(
            "batch_date",
            row_count.alias(entity),
            *(
                F.expr(rule.offenders).alias(rule.name)
                for rule in ALL_RULES
                if rule.entity == entity
            ),
        )
        for entity, (df, row_count) in sources.items()
    )
    rule_metrics = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            sum_integers(rule.entity).alias("rows_checked"),
            sum_integers(rule.name).alias("error_count"),
        )
        for rule in ALL_RULES
    )
    daily_counts = (
        union_by_name([feed.customers.select("batch_date"), *entity_counts])
        .groupBy("batch_date")
        .agg(F.array(*rule_metrics).alias("rules"))
        .select("batch_date", F.inline("rules"))
    )
    prior_window = (
        Window.partitionBy("rule")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumns(
        {
            "error_rate": F.try_divide("error_count", "rows_checked"),
            "prior_rate": F.try_divide(
                F.sum("error_count").over(prior_window),
                F.sum("rows_checked").over(prior_window),
            ),
        }
    )


def sample_errors_for_audit(feed: Feed, sample_size: int = 20) -> DataFrame:
    """Sample `sample_size` referential errors per day and rule for manual review, with their `population` size.

    Rows are selected in order of the SHA-256 hash of their row_id, so the sample is reproducible in any tool.
    """
    group_key = [*feed.batch, "rule"]
    errors = materialize(
        find_errors_with_row_ids(feed, REFERENTIAL_RULES).drop("message")
    )
    hashed_errors = errors.withColumn(
        "lot", F.sha2(F.col("row_id").cast("string"), 256)
    )
    sample = top_n_per_key(hashed_errors, group_key, ["lot"], sample_size, "draw_no")
    return sample.join(
        count_per_key(errors, group_key, "population"), group_key
    ).select(
        *group_key,
        "draw_no",
        "row_id",
        "customer_reference",
        "order_reference",
        "population",
    )


def silent_gaps(feed: Feed) -> DataFrame:
    """Return order rows without items and customer rows without orders. Neither is a validation error."""
    gaps = {
        "order_without_items": lines.get_orders_without_items(feed),
        "customer_without_orders": lines.get_customers_without_orders(feed),
    }
    all_gaps = union_by_name(
        df.withColumn("gap", F.lit(gap_type)) for gap_type, df in gaps.items()
    )
    return all_gaps.select(
        "gap", "row_id", *feed.batch, "customer_reference", "order_reference"
    )


def get_latest_daily_records(feed: Feed) -> DataFrame:
    """Deduplicate customers and orders by day and reference, keeping the entire last row in the file."""
    key = ["reference", *feed.batch]
    latest_records = (
        last_per_key(
            _with_reference_key(feed, entity).drop("order_reference"), key
        ).withColumn("entity", F.lit(entity))
        for entity in _UNIQUE_FIELD
    )
    detail_columns = [
        "id",
        "customer_reference",
        "first_name",
        "last_name",
        "status",
        "order_status",
        "order_timestamp",
    ]
    return union_by_name(latest_records).select(
        "entity", *feed.batch, "reference", "row_id", *detail_columns
    )


def duplicate_references(feed: Feed) -> DataFrame:
    """Find customer and order references duplicated within a daily file. `variants` is 1 for exact duplicates."""
    key = ["entity", *feed.batch, "reference"]
    records = union_by_name(
        _with_reference_key(feed, entity).select(
            F.lit(entity).alias("entity"),
            *feed.batch,
            "reference",
            "row_id",
            *(
                null_to_empty(name).alias(f"field_{n}")
                for n, name in enumerate(f for f in FIELDS[entity] if f != key_field)
            ),
        )
        for entity, key_field in _UNIQUE_FIELD.items()
    )
    variants = records.groupBy(
        *(name for name in records.columns if name != "row_id")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    references = variants.groupBy(*key).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("variants"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )
    return references.filter(F.col("row_count") > 1)


def find_duplicate_line_items(items: DataFrame) -> DataFrame:
    """Find line items duplicated within or across days, with the excess spend from the duplicates."""
    distinct_lines = items.groupBy(
        *(null_to_empty(name).alias(name) for name in LINE_FIELDS)
    ).agg(
        F.min(F.struct("batch_date", "row_id")).alias("first"),
        F.count("*").alias("copies"),
        F.collect_set("batch_date").alias("days"),
    )
    excess_spend = F.coalesce(strict_amount(F.col("total_price")), F.lit(0)) * (
        F.col("copies") - 1
    )
    return distinct_lines.filter(F.col("copies") > 1).select(
        F.col("first.row_id").alias("first_row_id"),
        F.col("first.batch_date").alias("first_date"),
        "order_reference",
        "copies",
        F.size("days").cast("bigint").alias("day_count"),
        excess_spend.cast(TOTAL_TYPE).alias("surplus_total"),
    )


def compute_export_lag(orders: DataFrame) -> DataFrame:
    """Count order rows dated on, before or after each batch date, and those with no parseable timestamp.

    The daily job uses only the file's date, so a late export shifts spend to another day.
    """
    lag = F.col("lag")
    return (
        orders.withColumn(
            "lag", F.datediff("batch_date", order_date(F.col("order_timestamp")))
        )
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(lag == 0).alias("same_day"),
            F.count_if(lag > 0).alias("exported_late"),
            F.count_if(lag < 0).alias("dated_ahead"),
            F.count_if(lag.isNull()).alias("undated"),
            F.max(lag).alias("max_days_late"),
        )
    )


def profile_columns(entity_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, empty, padded and distinct value counts and the maximum length per daily file and column.

    `entity_dfs` maps each entity to its raw DataFrame, in which null and '' are still distinct.
    """
    group_key = ["entity", "batch_date", "column_name"]
    cells = union_by_name(
        df.unpivot(
            "batch_date", list(FIELDS[entity]), "column_name", "value"
        ).withColumn("entity", F.lit(entity))
        for entity, df in entity_dfs.items()
    )
    value = F.col("value")
    is_padded = (
        value.startswith(" ")
        | value.endswith(" ")
        | value.startswith("\t")
        | value.endswith("\t")
    )
    checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": is_padded,
    }
    return (
        count_per_key(cells, [*group_key, "value"], "rows")
        .groupBy(*group_key)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def price_outliers(items: DataFrame, factor: int = 10) -> DataFrame:
    """Find line items whose unit price is more than `factor` times above or below the item's exact median.

    Unit prices are held as integer cents because decimal division and comparison are several times slower.
    """
    named_items = items.filter(F.col("item_name") != "")
    cents = (strict_amount(F.col("total_price")) * 100).cast("bigint")
    units = usable_quantity(F.col("quantity"))
    unit_cents = F.expr(
        "if(cents > 0, (2 * cents + units) div (2 * units), NULL)"
    ).alias("unit_cents")
    prices = named_items.withColumns({"cents": cents, "units": units}).select(
        "row_id", "batch_date", "item_name", unit_cents
    )

    price_counts = count_per_key(prices, ["item_name", "unit_cents"], "rows")
    median_bounds = weighted_median_bounds(
        price_counts, ["item_name"], "unit_cents", "rows"
    )
    medians = broadcast_if_small(
        median_bounds.select("item_name", F.col("lower_middle").alias("median_cents"))
    )
    prices_with_median = prices.join(medians, "item_name")
    price = F.col("unit_cents")
    median = F.col("median_cents")
    is_outlier = (price > F.try_multiply(median, F.lit(factor))) | (
        median > F.try_multiply(price, F.lit(factor))
    )
    return prices_with_median.filter(is_outlier).select(
        "row_id",
        "batch_date",
        "item_name",
        (price * F.lit(_CENT)).cast(PRICE_TYPE).alias("unit_price"),
        (median * F.lit(_CENT)).cast(PRICE_TYPE).alias("median_unit_price"),
        F.when(price > median, "high").otherwise("low").alias("direction"),
    )


def _with_reference_key(feed: Feed, entity: str) -> DataFrame:
    return feed.entity(entity).withColumn("reference", F.col(_UNIQUE_FIELD[entity]))
