"""Message ordering within a batch, for consumers that depend on it.

Jobs send in parallel and guarantee only that summaries precede errors. These plans assign 1-based
sequence numbers per batch, in the order a sequential run would emit the messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.json_text import encode
from daytally.operators.keyed import unmatched_keys
from daytally.operators.reshape import union_by_name
from daytally.operators.sequence import number_large_groups, paginate_numbered_rows
from daytally.operators.skew import broadcast_if_small, skew_join
from daytally.plans import summaries
from daytally.plans.books import get_first_buyers
from daytally.plans.messages import (
    ALL_ORDERS_LAYOUT,
    ERROR,
    MESSAGE_COLUMNS,
    SUMMARY,
    to_typed_messages,
)
from daytally.plans.profiles import ITEM_DRIVEN, MATCHED, Profile, ReconciliationResult
from daytally.plans.validation import (
    REFERENTIAL_RULES,
    ValidationRule,
    find_errors_with_row_ids,
    trace_errors_from_aggregates,
)
from daytally.session import materialize


def number_messages(
    feed: Feed, profile: Profile, result: ReconciliationResult
) -> DataFrame:
    """Return a reconciled feed's messages with `seq`: summaries in the profile's order, then errors by rule.

    Summaries are sorted by the customer's first order row, by reference for `MATCHED`, or by first item for
    `ITEM_DRIVEN`. Each rule's errors are sorted by source row. The feed must be reconciled with `traced`.
    """
    summary_df = to_typed_messages(profile.summarise(result.books), SUMMARY).withColumn(
        "rule", F.lit(SUMMARY)
    )
    if profile.name == ITEM_DRIVEN.name:
        summary_df = summary_df.join(
            _get_first_item_row_ids_by_customer(feed, _get_first_item_row_ids(feed)),
            feed.customer_key,
        )
    elif profile.name != MATCHED.name and "row_id" not in summary_df.columns:
        summary_df = summary_df.join(_get_first_order_row_ids(feed), feed.customer_key)
    errors = to_typed_messages(
        trace_errors_from_aggregates(feed, result.books, profile.rules), ERROR
    )
    messages = union_by_name([summary_df, errors]).select(
        *feed.batch, "rule", "row_id", *MESSAGE_COLUMNS
    )
    publishable_df = messages.join(
        broadcast_if_small(result.stopped), list(feed.batch), "left_anti"
    )
    numbered_df = _number_by_section(
        publishable_df,
        feed.batch,
        "rule",
        [SUMMARY, *(rule.name for rule in profile.rules)],
    )
    return numbered_df.select(*feed.batch, "seq", *MESSAGE_COLUMNS)


def number_all_orders_messages(feed: Feed) -> DataFrame:
    """Number the all-orders messages: summaries by first order row, then each rule's errors in file order.

    `section` is 'summary' or the rule's name, and `row_id` is the source row that determines the message's position.
    """
    known_customers = _get_first_order_row_ids(feed).join(
        feed.customers.select(*feed.customer_key).distinct(), feed.customer_key
    )
    errors = (
        find_errors_with_row_ids(feed, REFERENTIAL_RULES)
        .withColumnRenamed("rule", "section")
        .drop("message")
    )
    messages = union_by_name(
        [known_customers.withColumn("section", F.lit("summary")), errors]
    )
    sections = ["summary", *(rule.name for rule in REFERENTIAL_RULES)]
    numbered_df = _number_by_section(messages, feed.batch, "section", sections)
    return numbered_df.select(
        *feed.batch, "seq", "section", "row_id", "customer_reference", "order_reference"
    )


def number_errors(
    feed: Feed, rules: Sequence[ValidationRule] = REFERENTIAL_RULES
) -> DataFrame:
    """Add `seq` to the output of `find_errors_with_row_ids`, numbering by rule and then in file order."""
    return _number_by_section(
        find_errors_with_row_ids(feed, rules),
        feed.batch,
        "rule",
        [rule.name for rule in rules],
    )


def number_summaries(feed: Feed) -> DataFrame:
    """Number the `MATCHED` summaries by customer reference and the `ITEM_DRIVEN` summaries by first item."""
    first_items = materialize(_get_first_item_row_ids(feed))
    orders_with_items = skew_join(
        feed.orders, first_items, feed.order_key, "left_semi"
    ).filter(F.col("customer_reference") != "")
    known_customers = feed.customers.select(*feed.customer_key).distinct()
    matched_customers = (
        orders_with_items.select(*feed.customer_key)
        .distinct()
        .join(known_customers, feed.customer_key)
    )
    customers_by_profile = {
        MATCHED.name: matched_customers,
        ITEM_DRIVEN.name: _get_first_item_row_ids_by_customer(feed, first_items),
    }
    combined_df = union_by_name(
        df.withColumn("profile", F.lit(name))
        for name, df in customers_by_profile.items()
    )
    groups = [*feed.batch, "profile"]
    numbered_df = number_large_groups(
        combined_df, groups, ["row_id", "customer_reference"], "seq"
    )
    return numbered_df.select(*groups, "seq", "customer_reference")


def paginate_errors(
    feed: Feed,
    page_size: int = 100,
    rules: Sequence[ValidationRule] = REFERENTIAL_RULES,
) -> DataFrame:
    """Paginate each batch's ordered errors into JSON arrays of up to `page_size`. Error-free batches get one page, '[]'."""
    errors = to_typed_messages(number_errors(feed, rules), ERROR)
    pages = paginate_numbered_rows(
        errors, feed.batch, "seq", F.struct(*ALL_ORDERS_LAYOUT.fields(ERROR)), page_size
    )
    serialized_pages = pages.select(
        *feed.batch,
        "page_no",
        F.size("page").alias("record_count"),
        F.element_at("page", 1)["order_reference"].alias("first_order_reference"),
        F.element_at("page", -1)["order_reference"].alias("last_order_reference"),
        encode(F.col("page")).alias("json_text"),
    )
    error_free_batches = unmatched_keys(
        feed.batches(), errors.filter(F.col("seq") == 1), feed.batch
    )
    return union_by_name(
        [
            serialized_pages,
            error_free_batches.withColumns(
                {
                    "page_no": F.lit(1),
                    "record_count": F.lit(0),
                    "json_text": F.lit("[]"),
                }
            ),
        ]
    )


def _get_first_order_row_ids(feed: Feed) -> DataFrame:
    return feed.orders.groupBy(*feed.customer_key).agg(F.min("row_id").alias("row_id"))


def _get_first_item_row_ids(feed: Feed) -> DataFrame:
    return feed.items.groupBy(*feed.order_key).agg(F.min("row_id").alias("row_id"))


def _get_first_item_row_ids_by_customer(
    feed: Feed, first_items: DataFrame
) -> DataFrame:
    items_with_buyers = first_items.join(
        get_first_buyers(feed.orders, feed.order_key), feed.order_key, "left"
    )
    return items_with_buyers.groupBy(
        summaries.get_attributed_customer(), *feed.batch
    ).agg(F.min("row_id").alias("row_id"))


def _number_by_section(
    df: DataFrame, batch_cols: Sequence[str], section_col: str, sections: list[str]
) -> DataFrame:
    """Add `seq` per batch in section order. Materializes `df` so range sampling does not recompute upstream joins."""
    ranked_df = materialize(df).withColumn(
        "_section", F.array_position(F.lit(sections), F.col(section_col))
    )
    return number_large_groups(
        ranked_df, batch_cols, ["_section", "row_id", "customer_reference"], "seq"
    ).drop("_section")
