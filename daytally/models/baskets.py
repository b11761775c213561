"""Frequent itemset mining to find items that are often ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.text import null_to_empty
from daytally.operators.keyed import count_per_key
from daytally.operators.skew import skew_join
from daytally.session import cached, materialize

# Maximum number of item names in a projected database (the baskets containing an itemset) mined in a single task.
_NAMES_PER_TASK = 200_000


def frequent_item_sets(
    items: DataFrame, min_baskets: int = 10, support_denominator: int = 500
) -> DataFrame:
    """Return item pairs and triples in at least `min_baskets` baskets with support >= 1 / `support_denominator`.

    A basket is the set of item names in one order across all days. Only frequent names are collected, which
    caps a basket at `support_denominator` times the mean basket size, however large a till order grows. Baskets
    are mined as single-itemset sequences with PrefixSpan because, unlike FP-Growth, it can stop at three items.
    """
    valid_items = items.filter(
        (F.col("order_reference") != "") & (F.col("item_name") != "")
    )
    basket_items = valid_items.select("order_reference", "item_name").distinct()
    with cached(basket_items):
        basket_count = basket_items.select("order_reference").distinct().count()
        min_count = max(min_baskets, -(-basket_count // support_denominator))
        frequent_items = count_per_key(basket_items, ["item_name"], "baskets").filter(
            F.col("baskets") >= min_count
        )
        baskets = materialize(
            skew_join(
                basket_items,
                frequent_items,
                ["item_name"],
                "left_semi",
                left_id="order_reference",
            )
            .groupBy("order_reference")
            .agg(F.collect_list("item_name").alias("names"))
            .filter(F.size("names") > 1)
            .select(F.array("names").alias("sequence"))
        )
    # PrefixSpan rounds the support threshold up to a basket count; subtract 0.5 to absorb floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    prefix_span = PrefixSpan(
        minSupport=min_support, maxPatternLength=3, maxLocalProjDBSize=_NAMES_PER_TASK
    )
    patterns = prefix_span.findFrequentSequentialPatterns(baskets)
    names = F.sort_array(F.flatten("sequence"))
    return patterns.filter((F.size(names) > 1) & (F.col("freq") >= min_count)).select(
        F.get(names, 0).alias("item_a"),
        F.get(names, 1).alias("item_b"),
        null_to_empty(F.get(names, 2)).alias("item_c"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
