"""Audit price overrides and outliers, since a single paid price can override the catalog price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from cartledger.functions.money import safe_divide
from cartledger.operators.catalog import valid_listings
from cartledger.operators.curation import highest_paid_prices, priced_transactions
from cartledger.operators.joins import lookup
from cartledger.operators.quantiles import medians


def price_repair_audit(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Return each listed price the master overrides, with the number of facts at the new price."""
    join_keys = ["load_date", "product_id"]
    price_stats = (
        priced_transactions(facts)
        .groupBy(*join_keys, "price")
        .count()
        .groupBy(*join_keys)
        .agg(
            F.max("price").alias("observed_price"),
            F.sum("count").alias("priced_facts"),
            max_by("count", "price").alias("facts_at_price"),
        )
    )
    listed_price = col("listed_price")
    observed_price = col("observed_price")
    listings = valid_listings(raw_catalog).withColumnRenamed("price", "listed_price")
    return (
        lookup(
            listings.select(*join_keys, listed_price).distinct(), price_stats, join_keys
        )
        .filter(listed_price != observed_price)
        .select(
            *join_keys,
            listed_price,
            observed_price,
            safe_divide(observed_price, listed_price).alias("change_ratio"),
            "priced_facts",
            "facts_at_price",
        )
    )


def price_outliers(facts: DataFrame, factor: int = 3, min_facts: int = 5) -> DataFrame:
    """Return facts priced more than ``factor`` times above or below their product's exact median.

    ``highest_in_batch`` flags those that set the product's price in the master.
    """
    priced_facts = priced_transactions(facts)
    histogram = priced_facts.groupBy("product_id", col("price").alias("value")).agg(
        count("*").alias("weight")
    )
    median_prices = medians(histogram, ["product_id"]).filter(
        col("population") >= min_facts
    )
    twice_price = col("price") * 2
    twice_median = col("twice_median")
    outliers = lookup(priced_facts, median_prices, "product_id").filter(
        (twice_price > twice_median * factor) | (twice_price * factor < twice_median)
    )
    return lookup(
        outliers, highest_paid_prices(facts), ["load_date", "product_id"], "left"
    ).select(
        *facts.columns,
        (twice_median.cast("double") / 2).alias("median_price"),
        (col("price") == col("observed_price")).alias("highest_in_batch"),
    )
