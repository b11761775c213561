"""Predict the probability that a customer places a repeat order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.keyed import count_per_key
from daytally.session import materialize


def repeat_order_forecast(orders: DataFrame, horizon: int = 7) -> DataFrame:
    """Backtest a repeat-order forecast with a cutoff `horizon` days before the latest date.

    Returns `past_orders`, `probability` and `ordered_again` for every customer known at the cutoff. The
    model is a logistic regression trained on the same task one horizon earlier, so no data after the
    cutoff leaks into training.
    """
    dated_orders = orders.withColumn("day", F.unix_date("batch_date"))
    counts = materialize(
        count_per_key(dated_orders, ["customer_reference", "day"], "orders")
    )
    first_day, last_day = (
        day or 0 for day in counts.agg(F.min("day"), F.max("day")).first()
    )
    cutoff = last_day - horizon

    daily_orders = counts.filter(F.col("customer_reference") != "")
    training_data = _build_features_as_of(
        daily_orders.filter(F.col("day") <= cutoff),
        first_day,
        cutoff - horizon,
        horizon,
    )
    return _build_features_as_of(daily_orders, first_day, cutoff, horizon).select(
        "customer_reference",
        "past_orders",
        "ordered_again",
        _fit_probability(training_data).alias("probability"),
    )


def _build_features_as_of(
    daily_orders: DataFrame, first_day: int, cutoff: int, horizon: int
) -> DataFrame:
    """Build per-customer labels and features, normalised by history length to be comparable across cutoffs."""
    is_past = F.col("day") <= cutoff
    history_days = max(cutoff - first_day + 1, 1)
    customers = daily_orders.groupBy("customer_reference").agg(
        F.sum(F.when(is_past, F.col("orders"))).alias("past_orders"),
        F.max(F.when(is_past, F.col("day"))).alias("last_day"),
        F.bool_or(~is_past).alias("ordered_again"),
    )
    return customers.filter(F.col("past_orders").isNotNull()).withColumns(
        {
            "log_rate": F.log(F.col("past_orders") * horizon / history_days),
            "idle": (cutoff - F.col("last_day")) / history_days,
        }
    )


def _fit_probability(training_data: DataFrame) -> Column:
    """Fit the model and return its probability expression. Fall back to a Poisson process if a class is missing."""
    feature_cols = ["log_rate", "idle"]
    # Collapse customers with identical features and label into one weighted example.
    group_cols = [*feature_cols, "ordered_again"]
    examples = materialize(
        count_per_key(training_data, group_cols, "weight").sortWithinPartitions(
            *group_cols
        )
    )
    if examples.select("ordered_again").distinct().count() < 2:
        return 1 - F.exp(-F.exp("log_rate"))
    model = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(
        examples.withColumns(
            {
                "features": array_to_vector(F.array(*feature_cols)),
                "label": F.col("ordered_again").cast("double"),
            }
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
