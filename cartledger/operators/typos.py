"""Replace mistyped quantities and prices so that a few outliers do not dominate estimates."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartledger.operators.joins import lookup
from cartledger.operators.quantiles import quantile_rank, values_at_ranks
from cartledger.session import materialize

# Values above this multiple of the product's median are treated as typos.
OUTLIER_FACTOR = 20


def replace_outliers(
    facts: DataFrame,
    columns: Sequence[Literal["quantity", "price"]],
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return all ``facts``, with outliers in ``columns`` replaced by the product's median.

    Uses the lower median of the positive values. Quantities get one extra observation of 1, so that
    a single mistyped quantity cannot be its own median. Facts without a product are unchanged.
    """
    value_counts = materialize(
        facts.groupBy("product_id", *columns).count(), "values-sold"
    )
    for name in columns:
        value, median = col(name), col("usual")
        histogram = value_counts.filter(value > 0).selectExpr(
            "product_id", f"{name} AS value", "count AS weight"
        )
        if name == "quantity":
            histogram = histogram.union(
                histogram.select("product_id", lit(1), lit(1)).distinct()
            )
        medians = values_at_ranks(
            histogram, ["product_id"], {"usual": quantile_rank(1, 2)}
        )
        facts = lookup(
            facts, medians.select("product_id", "usual"), "product_id", "left"
        )
        corrected = when(value / factor > median, median).otherwise(value)
        facts = facts.withColumn(name, corrected).drop("usual")
    return facts
