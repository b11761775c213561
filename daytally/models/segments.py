"""Customer segmentation by order count, spend and recency."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import total
from daytally.session import materialize, run_concurrently


def customer_segments(
    daily_summaries: DataFrame, num_segments: int = 5, starts: int = 5
) -> DataFrame:
    """Aggregate daily customer summaries and assign each customer a 1-based `segment` using k-means.

    The features are log order count, log spend and `idle_days` since the customer's last order, each
    standardised. K-means is fitted on all customers with `starts` different seeds, and the model with the
    lowest inertia is used.
    """
    customers = materialize(
        daily_summaries.groupBy("customer_reference").agg(
            F.sum("order_count").alias("order_count"),
            total("total_price").alias("total_price"),
            F.max(F.unix_date("batch_date")).alias("last_day"),
        )
    )
    raw_features = [
        F.log1p("order_count"),
        F.log1p(F.greatest("total_price", F.lit(0))),
        -F.col("last_day"),
    ]
    latest_day, *stats = customers.agg(
        F.max("last_day"), *(F.array(F.avg(x), F.stddev_pop(x)) for x in raw_features)
    ).first()
    features = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(raw_features, stats, strict=True)
    ]
    customer_features = customers.withColumns(
        {
            "idle_days": F.lit(latest_day).cast("int") - F.col("last_day"),
            "features": array_to_vector(F.array(*features)),
        }
    )
    if not any(stddev for _, stddev in stats):
        predictions = customer_features.withColumn("prediction", F.lit(0))
    else:
        # Sort so that seeded initialisation does not depend on shuffle block order.
        examples = materialize(
            customer_features.sortWithinPartitions("customer_reference").select(
                "features"
            )
        )
        # The default solver fails if there are fewer distinct points than segments.
        make_kmeans = partial(
            KMeans, k=num_segments, maxIter=50, tol=0.002, solver="row"
        )
        fit_jobs = (
            partial(make_kmeans(seed=seed).fit, examples) for seed in range(starts)
        )
        models = run_concurrently(daily_summaries.sparkSession, *fit_jobs)
        predictions = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(customer_features)
    return predictions.select(
        "customer_reference",
        "order_count",
        "total_price",
        "idle_days",
        (F.col("prediction") + 1).alias("segment"),
    )
