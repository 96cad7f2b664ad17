"""Transaction anomaly scoring, used to prioritise fraud review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from cartledger.functions.money import amount
from cartledger.functions.picking import last_by
from cartledger.operators.joins import left_join_summary

# Prior standard deviation of each log-transformed metric, for products or customers with little
# history. PRIOR_FACTS is the pseudo-count given to this prior and to the list price.
PRIOR_STDDEV = {"price": 0.2, "quantity": 0.6, "amount": 1.0}
PRIOR_FACTS = 5
ONE_CENT = 0.01


def unusual_transaction_scores(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, its three component z-scores, and a ``reason`` naming the largest.

    Z-scores are computed on a log scale: price and quantity against the product's other facts,
    and amount against the customer's. The list price acts as a prior that stabilises the estimate
    for low-volume products. A z-score is null if there is no baseline to compare against.
    """
    log_columns = {
        "log_price": _clipped_log(col("price"), ONE_CENT),
        "log_quantity": _clipped_log(F.abs(col("quantity").cast("long")), 1),
        "log_amount": _clipped_log(F.abs(amount()), ONE_CENT),
    }
    log_facts = facts.withColumns(log_columns)
    list_prices = (
        raw_catalog.filter(col("price") > 0)
        .groupBy("product_id")
        .agg(log(last_by("price", ["load_date", "price"])).alias("log_list_price"))
    )
    product_stats = (
        log_facts.groupBy("product_id")
        .agg(*_moments("price"), *_moments("quantity"))
        .join(list_prices, "product_id", "left")
    )
    customer_stats = log_facts.groupBy("customer_id").agg(*_moments("amount"))
    enriched = left_join_summary(log_facts, customer_stats, ["customer_id"])
    enriched = left_join_summary(enriched, product_stats, ["product_id"])

    abs_z = {
        name: coalesce(F.abs(f"{name}_deviation"), lit(0.0)) for name in PRIOR_STDDEV
    }
    max_deviation = greatest(
        *(struct(z.alias("size"), lit(name).alias("name")) for name, z in abs_z.items())
    )
    return enriched.select(
        *facts.columns,
        _leave_one_out_deviation("price", expected=col("log_list_price")),
        _leave_one_out_deviation("quantity"),
        _leave_one_out_deviation("amount"),
    ).select(
        "*",
        sqrt(sum(z * z for z in abs_z.values())).alias("score"),
        when(max_deviation["size"] > 0, max_deviation["name"]).alias("reason"),
    )


def _clipped_log(value: Column, lower_bound: float) -> Column:
    return log(when(value < lower_bound, lower_bound).otherwise(value))


def _moments(name: str) -> list[Column]:
    value = col(f"log_{name}")
    return [
        F.count(value).alias(f"{name}_count"),
        F.sum(value).alias(f"{name}_sum"),
        F.sum(value * value).alias(f"{name}_squares"),
    ]


def _leave_one_out_deviation(name: str, expected: Column | None = None) -> Column:
    """Return a fact's z-score against the rest of its group, so an outlier cannot mask itself."""
    value = col(f"log_{name}")
    count = col(f"{name}_count") - 1
    total = col(f"{name}_sum") - value
    sum_squares = col(f"{name}_squares") - value * value
    centred_sum_squares = sum_squares - total * total / greatest(count, lit(1))
    variance = (centred_sum_squares + PRIOR_FACTS * PRIOR_STDDEV[name] ** 2) / (
        count + PRIOR_FACTS
    )
    mean = try_divide(total, count)
    if expected is not None:
        mean = coalesce((total + PRIOR_FACTS * expected) / (count + PRIOR_FACTS), mean)
    return ((value - mean) / sqrt(variance)).alias(f"{name}_deviation")
