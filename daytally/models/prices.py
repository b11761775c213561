"""Imputation of blank or malformed line prices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import PRICE_LIMIT, lenient_amount, strict_amount
from daytally.functions.text import null_to_empty
from daytally.operators.keyed import count_per_key
from daytally.operators.sequence import weighted_median_bounds
from daytally.operators.skew import broadcast_if_small
from daytally.session import materialize

_CELL_KEY = ["name", "log_units", "price"]
_MIN_PRICE = 0.01


@dataclass(frozen=True)
class PriceModel:
    """Models line price as unit price * quantity ^ elasticity. Prices are stored in log space.

    Every parameter is an exact median, so the model is robust to prices that are off by a factor of 100. An
    invalid quantity falls back to the item's median line price, and unseen items fall back to the global medians.
    """

    catalogue: DataFrame
    elasticity: float
    per_unit: float | None
    per_line: float | None

    @classmethod
    def fit(cls, items: DataFrame) -> PriceModel:
        """Fit the model on item rows with a valid, positive price."""
        return cls.from_counts(
            materialize(count_per_key(_with_features(items), _CELL_KEY, "rows"))
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> PriceModel:
        """Fit the model from the `rows` count per name, quantity and price. Reads `counts` several times."""
        valid_counts = counts.filter(F.col("price") > 0).withColumn(
            "log_price", F.log("price")
        )
        elasticity = _estimate_elasticity(valid_counts)
        exploded = valid_counts.withColumn("overall", F.explode(F.lit([False, True])))
        exploded = exploded.withColumn(
            "name", F.when(F.col("overall"), "").otherwise(F.col("name"))
        )
        per_unit = F.col("log_price") - elasticity * F.col("log_units")
        medians = materialize(
            _weighted_medians(
                exploded,
                ["overall", "name"],
                per_unit=per_unit,
                per_line=F.col("log_price"),
            )
        )
        global_medians = medians.filter("overall").select(
            "per_unit", "per_line"
        ).first() or (None, None)
        return cls(
            medians.filter("NOT overall").drop("overall"), elasticity, *global_medians
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Add `predicted_price`, clamped to the valid price range. It is null only if there was no training data."""
        quantity_term = self.elasticity * F.col("log_units")
        per_unit, per_line = (
            F.lit(value).cast("double") for value in (self.per_unit, self.per_line)
        )
        price = F.exp(
            F.coalesce(
                F.col("per_unit") + quantity_term,
                "per_line",
                per_unit + quantity_term,
                per_line,
            )
        )
        clamped_price = F.when(
            price.isNotNull(),
            F.least(F.greatest(price, F.lit(_MIN_PRICE)), F.lit(PRICE_LIMIT)),
        )
        joined = _with_features(items).join(
            broadcast_if_small(self.catalogue), "name", "left"
        )
        return joined.select(*items.columns, clamped_price.alias("predicted_price"))


def impute_prices(items: DataFrame) -> DataFrame:
    """Predict all invalid prices (`role` 'imputed') and, for evaluation, the latest day's valid ones ('holdout').

    The model is trained only on days before the latest. Items are scanned once to train and once to predict.
    """
    counts = materialize(
        count_per_key(_with_features(items), [*_CELL_KEY, "batch_date"], "rows")
    )
    latest_date = F.lit(counts.agg(F.max("batch_date")).first()[0]).cast("date")
    model = PriceModel.from_counts(counts.filter(F.col("batch_date") < latest_date))
    is_invalid = F.col("actual_price").isNull()
    to_predict = items.withColumn(
        "actual_price", strict_amount(F.col("total_price"))
    ).filter((F.col("batch_date") == latest_date) | is_invalid)
    role = F.when(is_invalid, "imputed").otherwise("holdout")
    return model.predict(to_predict).select(
        "row_id", "batch_date", role.alias("role"), "actual_price", "predicted_price"
    )


def _with_features(items: DataFrame) -> DataFrame:
    """Add model inputs. Quantities '2 pcs', '2.0' and '-2' all parse as two units; '0' and other text give null."""
    log_units = F.log(F.abs(lenient_amount(F.col("quantity"))))
    price = strict_amount(F.col("total_price"))
    return items.withColumns(
        {"name": null_to_empty("item_name"), "log_units": log_units, "price": price}
    )


def _estimate_elasticity(counts: DataFrame) -> float:
    """Return the median slope of log price against log quantity, both centred on their per-item medians."""
    with_units = counts.filter(F.col("log_units").isNotNull())
    item_medians = _weighted_medians(
        with_units,
        ["name"],
        typical_price=F.col("log_price"),
        typical_units=F.col("log_units"),
    )
    slope = F.try_divide(
        F.col("log_price") - F.col("typical_price"),
        F.col("log_units") - F.col("typical_units"),
    )
    elasticity = _weighted_medians(
        with_units.join(broadcast_if_small(item_medians), "name"), [], slope=slope
    ).first()[0]
    return 1.0 if elasticity is None else elasticity


def _weighted_medians(
    counts: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the median of each measure per group, weighted by the `rows` column."""
    unpivoted = F.posexplode(F.array(*measures.values())).alias("measure", "value")
    bounds = weighted_median_bounds(
        counts.select(*group_cols, "rows", unpivoted),
        [*group_cols, "measure"],
        "value",
        "rows",
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / 2
    return bounds.groupBy(*group_cols).agg(
        *(
            F.max(F.when(F.col("measure") == index, median)).alias(name)
            for index, name in enumerate(measures)
        )
    )
