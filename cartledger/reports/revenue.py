"""Revenue reports by period and category. Each fact row is counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    min_by,
    unix_date,
    when,
)

from cartledger.functions.clock import sale_date, sale_month
from cartledger.functions.money import (
    amount,
    as_double,
    safe_divide,
    revenue,
    total,
    zero_if_below,
)
from cartledger.operators.catalog import with_current_category
from cartledger.operators.curation import is_purchase
from cartledger.operators.quantiles import medians
from cartledger.operators.ranking import ranked_top_k
from cartledger.session import materialize

NEGLIGIBLE_REVENUE = 1e-6


def top_products_per_category(
    facts: DataFrame, raw_catalog: DataFrame, k: int = 2
) -> DataFrame:
    """Return the top ``k`` products by revenue for each month and category."""
    monthly_revenue = (
        facts.filter(col("product_id").isNotNull() & col("event_time").isNotNull())
        .groupBy(sale_month().alias("sale_month"), "product_id")
        .agg(revenue().alias("revenue"))
    )
    top_products = ranked_top_k(
        with_current_category(monthly_revenue, raw_catalog),
        [desc("revenue"), "product_id"],
        k,
        per=["sale_month", "category"],
    )
    return top_products.select(
        "sale_month", "category", "place", "product_id", as_double("revenue")
    )


def category_revenue_trend(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Compute each category's daily revenue, with totals for the trailing and prior weeks."""
    product_daily = (
        facts.filter(col("event_time").isNotNull())
        .groupBy("product_id", sale_date().alias("sale_date"))
        .agg(revenue().alias("revenue"))
    )
    category_daily = (
        with_current_category(product_daily, raw_catalog)
        .groupBy("category", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    date_window = Window.partitionBy("category").orderBy(unix_date("sale_date"))
    week = F.sum("revenue").over(date_window.rangeBetween(-6, 0))
    prior_week = coalesce(
        F.sum("revenue").over(date_window.rangeBetween(-13, -7)), lit(0)
    )
    baseline = col("prior_week_revenue")
    return category_daily.withColumns(
        {"week_revenue": week, "prior_week_revenue": prior_week}
    ).select(
        "category",
        "sale_date",
        as_double("revenue"),
        as_double("week_revenue"),
        as_double("prior_week_revenue"),
        when(baseline > 0, safe_divide(col("week_revenue"), baseline)).alias(
            "week_ratio"
        ),
    )


def category_month_totals(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Build a category-by-month cube of fact row counts, distinct customers and revenue."""
    customer_totals = (
        with_current_category(facts, raw_catalog)
        .groupBy("category", sale_month().alias("sale_month"), "customer_id")
        .agg(count("*").alias("fact_rows"), revenue().alias("revenue"))
    )
    by_category = grouping("category") == 0
    by_month = grouping("sale_month") == 0
    breakdown = (
        when(by_category & by_month, "category_month")
        .when(by_category, "category")
        .when(by_month, "month")
        .otherwise("total")
    )
    return (
        customer_totals.cube("category", "sale_month")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("fact_rows").alias("fact_rows"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .select(
            "breakdown", "category", "sale_month", "fact_rows", "customers", "revenue"
        )
    )


def monthly_checkout_value(facts: DataFrame) -> DataFrame:
    """Compute the count, mean value and median value of first and repeat checkouts by month."""
    checkouts = (
        facts.filter(is_purchase())
        .groupBy("customer_id", "event_time")
        .agg(revenue().alias("value"))
    )
    first_checkouts = checkouts.groupBy("customer_id").agg(
        F.min("event_time").alias("event_time"),
        min_by("value", "event_time").alias("value"),
    )

    def with_weights(df: DataFrame, weights: dict[bool, int]) -> DataFrame:
        weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
        return df.select(
            "event_time", "value", explode(weight_map).alias("is_first", "weight")
        )

    # Count every checkout as a repeat, then reclassify first checkouts with offsetting weights.
    # This avoids a join on the customer, which would be skewed by high-volume accounts.
    histogram = (
        with_weights(checkouts, {False: 1})
        .unionByName(with_weights(first_checkouts, {False: -1, True: 1}))
        .groupBy(sale_month().alias("sale_month"), "is_first", "value")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 0)
    )
    histogram = materialize(histogram, "checkout-values")
    group_keys = ["sale_month", "is_first"]
    weighted_value = col("value") * col("weight")
    revenue_totals = histogram.groupBy(*group_keys).agg(
        F.sum(weighted_value).alias("takings")
    )
    return (
        medians(histogram, group_keys)
        .join(revenue_totals, group_keys)
        .select(
            *group_keys,
            col("population").alias("checkouts"),
            safe_divide(col("takings"), col("population")).alias("mean_value"),
            (col("twice_median").cast("double") / 2).alias("median_value"),
        )
    )


def price_volume_effects(facts: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into price, volume, gained and lost products."""
    monthly_sales = (
        facts.filter((col("quantity") > 0) & (col("price") > 0))
        .filter(col("product_id").isNotNull() & col("event_time").isNotNull())
        .groupBy("product_id", sale_month().alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("sales"))
    )
    # Each month is used twice: as its own current period and as the next month's prior period.
    is_current = col("age") == 0
    month_over_month = (
        monthly_sales.withColumn("age", explode(lit([0, 1])))
        .groupBy("product_id", add_months("month", col("age")).alias("sale_month"))
        .agg(
            F.sum(when(is_current, col("units"))).alias("units"),
            F.sum(when(is_current, col("sales"))).alias("sales"),
            F.sum(when(~is_current, col("units"))).alias("old_units"),
            F.sum(when(~is_current, col("sales"))).alias("old_sales"),
        )
    )
    units, sales = col("units"), col("sales")
    old_units = col("old_units")
    old_sales = col("old_sales")
    effects = {
        "revenue_change": total(sales) - total(old_sales),
        "price_effect": total(
            safe_divide(sales * old_units - old_sales * units, old_units)
        ),
        "volume_effect": total(safe_divide((units - old_units) * old_sales, old_units)),
        "gained_revenue": total(when(old_sales.isNull(), sales)),
        "lost_revenue": total(when(sales.isNull(), old_sales)),
    }
    return (
        month_over_month.groupBy("sale_month")
        .agg(
            ((count(sales) > 0) & (count(old_sales) > 0)).alias("comparable"),
            *(
                zero_if_below(effect.cast("double"), NEGLIGIBLE_REVENUE).alias(name)
                for name, effect in effects.items()
            ),
        )
        .filter("comparable")
        .drop("comparable")
    )
