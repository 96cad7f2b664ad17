"""Inventory planning from sales data alone: reorder points and suspected stockouts."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lag

from cartledger.functions.money import safe_divide
from cartledger.operators.typos import OUTLIER_FACTOR, replace_outliers
from cartledger.reports.products import daily_demand, product_demand_profile


def reorder_points(
    facts: DataFrame,
    lead_days: int = 7,
    service_level: float = 0.95,
    mistyped_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Compute each product's reorder point for a lead time of ``lead_days``.

    The reorder point is expected lead time demand plus safety stock, and covers the lead time with
    probability ``service_level``. Daily demands are assumed independent, with a normally
    distributed sum. Quantities above ``mistyped_factor`` times the product's typical quantity are
    replaced with the typical quantity.
    """
    safety_factor = NormalDist().inv_cdf(service_level) * math.sqrt(lead_days)
    demand = col("mean_units") * lead_days
    safety_stock = col("stddev_units") * safety_factor
    return product_demand_profile(
        replace_outliers(facts, ["quantity"], mistyped_factor)
    ).select(
        "product_id",
        demand.alias("lead_time_demand"),
        safety_stock.alias("safety_stock"),
        (demand + safety_stock).alias("reorder_point"),
    )


def suspected_stockouts(facts: DataFrame, max_chance: float = 0.001) -> DataFrame:
    """Find improbably long gaps between a product's sales and estimate the lost units.

    ``chance`` is the probability of that many consecutive days without a sale, given the share of
    days with sales between the product's first and last sale. ``missed_units`` is the mean daily
    demand over the rest of that period, multiplied by the gap length.
    """
    window = Window.partitionBy("product_id")
    previous_day = lag("day").over(window.orderBy("day"))
    idle_days = col("idle_days")
    period_days = col("period_days")
    gaps = daily_demand(facts).select(
        "product_id",
        date_add(previous_day, 1).alias("first_day"),
        (datediff("day", previous_day) - 1).alias("idle_days"),
        (datediff(F.max("day").over(window), F.min("day").over(window)) + 1).alias(
            "period_days"
        ),
        count("*").over(window).alias("selling_days"),
        F.sum("units").over(window).alias("units"),
    )
    probability = F.pow(
        safe_divide(period_days - col("selling_days"), period_days), idle_days
    )
    return gaps.filter(probability < max_chance).select(
        "product_id",
        "first_day",
        "idle_days",
        probability.alias("chance"),
        safe_divide(col("units") * idle_days, period_days - idle_days).alias(
            "missed_units"
        ),
    )
