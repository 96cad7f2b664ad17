"""Product reports: sales totals, discounts, ABC classification, demand and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    sqrt,
    struct,
    when,
)

from cartledger.functions.clock import sale_date
from cartledger.functions.money import as_double, safe_divide, revenue, total
from cartledger.functions.picking import first_by, nulls_last
from cartledger.operators.catalog import valid_listings
from cartledger.operators.curation import is_purchase
from cartledger.operators.joins import asof_join, lookup, bloom_prefilter
from cartledger.operators.ranking import with_running_total
from cartledger.session import materialize

# Cumulative revenue percentage at which each ABC class ends.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_sales(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Compute lifetime totals for every listed product, with zeros for those that never sold."""
    quantity = col("quantity")
    sales = facts.groupBy("product_id").agg(
        count("*").alias("fact_rows"),
        total(quantity).alias("units"),
        (-total(when(quantity < 0, quantity))).alias("returned_units"),
        revenue().cast("double").alias("revenue"),
        count_distinct("customer_id").alias("customers"),
        F.max("event_time").alias("last_event"),
    )
    products = valid_listings(raw_catalog).select("product_id").distinct()
    return products.join(sales, "product_id", "left").fillna(0)


def discounts_against_list_price(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Compare each product's paid revenue with its revenue at the list price on each sale date."""
    list_prices = (
        raw_catalog.filter((col("price") > 0) & col("product_id").isNotNull())
        .groupBy("product_id", col("load_date").alias("since"))
        .agg(F.max("price").alias("list_price"))
    )
    # Keep only price changes, so each sale joins to a few validity periods, not every snapshot.
    product_window = Window.partitionBy("product_id").orderBy("since")
    price_periods = (
        list_prices.withColumn("before", lag("list_price").over(product_window))
        .filter(~col("list_price").eqNullSafe(col("before")))
        .withColumn("until", lead("since").over(product_window))
    )
    sales = facts.filter((col("quantity") > 0) & (col("price") >= 0))
    valid_to = col("until")
    list_price = col("list_price")
    return (
        lookup(sales, price_periods, "product_id")
        .filter(
            (sale_date() >= col("since"))
            & (valid_to.isNull() | (sale_date() < valid_to))
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col("price") < list_price).alias("discounted_facts"),
            F.sum(col("quantity") * list_price).cast("double").alias("list_revenue"),
            revenue().cast("double").alias("paid_revenue"),
        )
        .withColumn("paid_share", col("paid_revenue") / col("list_revenue"))
    )


def product_abc_classes(facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        facts.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(revenue().alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_running_total(
        product_revenue, [desc("revenue"), "product_id"], "revenue"
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    preceding_total = running_total - col("revenue")
    abc_class = (
        when(preceding_total * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "place",
        as_double("revenue"),
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def daily_demand(facts: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per ``product_id`` and ``day``. Returns do not reduce demand."""
    units = F.sum("quantity").cast("decimal(18,0)")
    return (
        _filter_demand_sales(facts)
        .groupBy("product_id", sale_date().alias("day"))
        .agg(units.alias("units"))
    )


def product_demand_profile(facts: DataFrame) -> DataFrame:
    """Profile each product's daily demand since its first sale, counting days with no sales as 0."""
    demand = daily_demand(facts)
    previous_day = lag("day").over(Window.partitionBy("product_id").orderBy("day"))
    product_stats = (
        demand.withColumn("gap", datediff("day", previous_day) - 1)
        .groupBy("product_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("selling_days"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("units")).alias("squares"),
            F.max("gap").alias("gap"),
        )
        .withColumn(
            "horizon",
            _filter_demand_sales(facts).agg(F.max("event_time").cast("date")).scalar(),
        )
    )
    period_days = datediff("horizon", "first_day") + 1
    units = col("units")
    idle_days = datediff("horizon", "last_day")
    return product_stats.select(
        "product_id",
        period_days.alias("period_days"),
        "selling_days",
        safe_divide(units, period_days).alias("mean_units"),
        (sqrt(period_days * col("squares") - units * units) / period_days).alias(
            "stddev_units"
        ),
        greatest("gap", idle_days).alias("longest_gap"),
        idle_days.alias("idle_days"),
    )


def match_returns(facts: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time.

    Ties are broken by highest price, then smallest transaction id. Unmatched returns are kept.
    """
    join_keys = ["customer_id", "product_id"]
    returns = materialize(facts.filter(col("quantity") < 0), "returns")
    matchable_returns = returns.dropna(subset=[*join_keys, "event_time"])
    sale = struct(
        col("transaction_id").alias("sale_id"),
        col("event_time").alias("sale_time"),
        col("price").alias("sale_price"),
    )
    sort_keys = [isnull("price"), -col("price"), nulls_last("transaction_id")]
    return_keys = matchable_returns.select(*join_keys).distinct()
    purchases = bloom_prefilter(
        facts.filter(is_purchase()), matchable_returns, join_keys
    )
    sales = (
        lookup(purchases, return_keys, join_keys, "semi")
        .groupBy(*join_keys, "event_time")
        .agg(first_by(sale, sort_keys).alias("sale"))
    )
    sales = materialize(sales, "returned-sales")
    matches = asof_join(matchable_returns, sales, join_keys, "event_time", "sale")
    enriched_returns = lookup(returns, matches, [*join_keys, "event_time"], "left")
    return enriched_returns.select(*facts.columns, "sale.*")


def _filter_demand_sales(facts: DataFrame) -> DataFrame:
    return facts.filter(
        (col("quantity") > 0)
        & col("product_id").isNotNull()
        & col("event_time").isNotNull()
    )
