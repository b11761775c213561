"""Reconciliation profiles, each combining a summary, price parser, validation rules and message layout."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.amounts import lenient_amount, optional_amount, strict_amount
from daytally.operators.skew import broadcast_if_small
from daytally.plans import summaries
from daytally.plans.books import FeedAggregates, JoinedFeedAggregates, PriceParser
from daytally.plans.messages import (
    ALL_ORDERS_LAYOUT,
    ITEM_DRIVEN_LAYOUT,
    MATCHED_LAYOUT,
    MessageLayout,
    union_messages,
)
from daytally.plans.validation import (
    ITEM_DRIVEN_RULES,
    REFERENTIAL_RULES,
    ValidationRule,
    errors,
)
from daytally.session import cached, materialize


@dataclass(frozen=True)
class Profile:
    """Configuration for reconciling a batch.

    Attributes:
        basis: selects the aggregate DataFrame from which both the summary and the errors are derived.
        stop_if: a SQL predicate on that DataFrame. A batch with any matching row is rejected and emits no messages.
    """

    name: str
    summarise: Callable[[FeedAggregates], DataFrame]
    parse: PriceParser
    rules: Sequence[ValidationRule]
    layout: MessageLayout
    basis: Callable[[JoinedFeedAggregates], DataFrame]
    stop_if: str | None


ALL_ORDERS = Profile(
    name="all_orders",
    summarise=summaries.all_orders,
    parse=strict_amount,
    rules=REFERENTIAL_RULES,
    layout=ALL_ORDERS_LAYOUT,
    basis=attrgetter("ledger"),
    stop_if="invalid_prices > 0 AND customer_rows > 0",
)
MATCHED = Profile(
    name="matched",
    summarise=summaries.matched,
    parse=optional_amount,
    rules=REFERENTIAL_RULES,
    layout=MATCHED_LAYOUT,
    basis=attrgetter("ledger"),
    stop_if="invalid_prices > 0",
)
ITEM_DRIVEN = Profile(
    name="item_driven",
    summarise=summaries.item_driven,
    parse=lenient_amount,
    rules=ITEM_DRIVEN_RULES,
    layout=ITEM_DRIVEN_LAYOUT,
    basis=attrgetter("credited_items"),
    stop_if=None,
)
PROFILES = {profile.name: profile for profile in (ALL_ORDERS, MATCHED, ITEM_DRIVEN)}


class ReconciliationResult(NamedTuple):
    """Messages for all successful batches, plus one row per batch rejected for an invalid price.

    Each `stopped` row has the batch columns and the `order_reference` of one item with an invalid price.
    Both DataFrames are derived from the aggregates in `books`.
    """

    messages: DataFrame
    stopped: DataFrame
    books: JoinedFeedAggregates


@contextmanager
def reconcile(
    feed: Feed, profile: Profile = ALL_ORDERS, *, traced: bool = False
) -> Iterator[ReconciliationResult]:
    """Reconcile every batch of a feed independently, in a single scan of the items.

    The profile's `basis` DataFrame is cached until the context exits, so write the results inside it. With
    `traced`, the aggregates retain the `row_id` of every order row, which `number_messages` requires.
    """
    aggregates = JoinedFeedAggregates(feed, profile.parse, ["row_id"] if traced else [])
    base_df = profile.basis(aggregates)
    with cached(base_df):
        messages = union_messages(
            profile.summarise(aggregates), errors(aggregates, profile.rules), feed.batch
        )
        if profile.stop_if:
            sample_reference = F.min("order_reference").alias("order_reference")
            rejected = materialize(
                base_df.filter(profile.stop_if)
                .groupBy(*feed.batch)
                .agg(sample_reference)
            )
            yield ReconciliationResult(
                messages.join(
                    broadcast_if_small(rejected), list(feed.batch), "left_anti"
                ),
                rejected,
                aggregates,
            )
        else:
            yield ReconciliationResult(
                messages,
                base_df.select(*feed.batch, "order_reference").limit(0),
                aggregates,
            )
