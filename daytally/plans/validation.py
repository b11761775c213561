"""The four validation rules. Each emits one error per invalid row, so duplicate errors are expected.

Messages and error rates only need violation counts per order, which the feed aggregates provide without
shuffling item rows. `find_errors_with_row_ids` applies the same rules at row level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.amounts import starts_negative
from daytally.operators.keyed import bloom_filter_by_keys
from daytally.operators.reshape import repeat_rows, union_by_name
from daytally.operators.skew import skew_join
from daytally.plans import lines
from daytally.plans.books import FeedAggregates


class ValidationRule(NamedTuple):
    """A data quality check on one entity's rows.

    `offenders` is a SQL expression for the number of invalid source rows that an input row represents. It can
    use the columns of `FeedAggregates.checked_orders` or, for items, those of `FeedAggregates.credited_items`.
    """

    name: str
    entity: str
    message: str
    offenders: str


# Queue consumers match on these four message texts.
UNKNOWN_CUSTOMER = ValidationRule(
    name="unknown_customer",
    entity="orders",
    message="Customer reference not found in customers.",
    offenders="if(customer_rows IS NULL, 1, 0)",
)
UNKNOWN_ORDER = ValidationRule(
    name="unknown_order",
    entity="items",
    message="Order reference not found in orders.",
    offenders="if(has_order, 0, item_rows)",
)
NEGATIVE_PRICE = ValidationRule(
    name="negative_price",
    entity="items",
    message="Total price should not be negative.",
    offenders="negative_prices",
)
UNDEFINED_CUSTOMER = ValidationRule(
    name="undefined_customer",
    entity="items",
    message="Customer reference is undefined.",
    offenders="if(customer_reference != '', 0, item_rows)",
)

REFERENTIAL_RULES = (UNKNOWN_CUSTOMER, UNKNOWN_ORDER)
ITEM_DRIVEN_RULES = (NEGATIVE_PRICE, UNDEFINED_CUSTOMER)
ALL_RULES = REFERENTIAL_RULES + ITEM_DRIVEN_RULES


def errors(books: FeedAggregates, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule violation, with the batch columns, `rule`, both references and `message`."""
    return repeat_rows(
        _find_violations(
            partial(_select_aggregate_for_rules, books, rules), rules, books.batch
        ),
        "offenders",
    )


def find_errors_with_row_ids(feed: Feed, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the same rows as `errors`, each with the `row_id` of its source row."""
    return _find_violations(
        partial(_prepare_rows_for_validation, feed), rules, [*feed.batch, "row_id"]
    ).drop("offenders")


def trace_errors_from_aggregates(
    feed: Feed, books: FeedAggregates, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return the same rows as `find_errors_with_row_ids`, using aggregates that retain the orders' `row_id`.

    The aggregates already identify orders with invalid items, so the items of other orders are not shuffled.
    """

    def get_entity_df(entity: str) -> DataFrame:
        aggregate_df = _select_aggregate_for_rules(books, rules, entity)
        if entity == "orders":
            return aggregate_df
        has_violation = " OR ".join(
            f"{rule.offenders} > 0" for rule in rules if rule.entity == entity
        )
        flagged_orders = aggregate_df.filter(has_violation).select(
            *feed.order_key, "customer_reference", "has_order"
        )
        candidate_items = bloom_filter_by_keys(
            _flag_negative_prices(feed.items), flagged_orders, feed.order_key
        )
        return skew_join(candidate_items, flagged_orders, feed.order_key).withColumn(
            "item_rows", F.lit(1)
        )

    return _find_violations(get_entity_df, rules, [*feed.batch, "row_id"]).drop(
        "offenders"
    )


def _select_aggregate_for_rules(
    books: FeedAggregates, rules: Sequence[ValidationRule], entity: str
) -> DataFrame:
    """Return the cheapest aggregate DataFrame on which these rules can be evaluated for an entity."""
    if entity == "orders":
        return books.checked_orders
    return (
        books.orphan_items
        if set(rules) <= set(REFERENTIAL_RULES)
        else books.credited_items
    )


def _prepare_rows_for_validation(feed: Feed, entity: str) -> DataFrame:
    if entity == "orders":
        return lines.get_orders_with_unknown_customer(feed).withColumn(
            "customer_rows", F.lit(None)
        )
    items = _flag_negative_prices(feed.items)
    return lines.join_items_to_buyers(replace(feed, items=items)).withColumn(
        "item_rows", F.lit(1)
    )


def _flag_negative_prices(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "negative_prices", starts_negative(F.col("total_price")).cast("int")
    )


def _find_violations(
    get_entity_df: Callable[[str], DataFrame],
    rules: Sequence[ValidationRule],
    key_columns: Sequence[str],
) -> DataFrame:
    """Evaluate the rules in a single pass per entity. Only order errors populate `customer_reference`."""
    violation_dfs = []
    for entity in dict.fromkeys(rule.entity for rule in rules):
        entity_rules = [rule for rule in rules if rule.entity == entity]
        rule_results = [
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.message).alias("message"),
                F.expr(rule.offenders).cast("bigint").alias("offenders"),
            )
            for rule in entity_rules
        ]
        customer = (
            F.col("customer_reference")
            if entity == "orders"
            else F.lit(None).cast("string")
        )
        invalid_df = get_entity_df(entity).filter(
            " OR ".join(f"{rule.offenders} > 0" for rule in entity_rules)
        )
        violation_dfs.append(
            invalid_df.select(
                *key_columns,
                customer.alias("customer_reference"),
                "order_reference",
                F.inline(F.array(rule_results)),
            )
        )
    return union_by_name(violation_dfs).filter(F.col("offenders") > 0)
