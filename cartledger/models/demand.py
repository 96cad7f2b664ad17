"""Category demand forecasting and price elasticity estimation."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from cartledger.functions.clock import sale_date
from cartledger.functions.money import total, zero_if_below
from cartledger.models.holdout import HOLDOUT_DAYS
from cartledger.operators.catalog import with_current_category
from cartledger.operators.curation import priced_transactions
from cartledger.session import materialize

log = logging.getLogger(__name__)

# Half-lives, in days, of the exponential decay applied to the full history. Weekly seasonality
# changes more slowly than the level.
SEASONALITY_HALF_LIFE = 56
LEVEL_HALF_LIFE = 14
COEFFICIENT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForecastError:
    """A forecast's total absolute error, and the actual demand to normalise it by."""

    absolute_error: float
    actual_units: int


def forecast_category_demand(
    facts: DataFrame, raw_catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks from ``cutoff``.

    The forecast is the category's level multiplied by shop-wide weekly seasonality. Both are
    recency-weighted medians over the full history, which makes them robust to outliers such as
    promotions or mistyped quantities.
    """
    daily_product_units = (
        facts.filter((col("quantity") > 0) & col("event_time").isNotNull())
        .groupBy("product_id", datediff(sale_date(), lit(cutoff)).alias("offset"))
        .agg(F.sum("quantity").alias("units"))
    )
    daily_units = (
        with_current_category(daily_product_units, raw_catalog)
        .groupBy("category", "offset")
        .agg(F.sum("units").alias("units"))
    )
    daily_units = materialize(daily_units, "category-days")
    seasonality = lit(_estimate_weekly_seasonality(daily_units))

    # Fill date gaps so each category's series has one row per calendar day.
    offset = col("offset")
    first_day = col("first_day")
    all_offsets = explode(sequence(first_day, lit(HOLDOUT_DAYS - 1))).alias("offset")
    calendar = (
        daily_units.groupBy("category")
        .agg(F.min(offset).alias("first_day"))
        .filter(first_day < 0)
    )
    series = (
        calendar.select("category", all_offsets, lit(True).alias("is_forecast"))
        .unionByName(daily_units, allowMissingColumns=True)
        .groupBy("category", "offset")
        .agg(total("units").alias("units"), bool_or("is_forecast").alias("is_forecast"))
        .filter("is_forecast")
        .withColumn("rhythm", seasonality[pmod(offset, lit(7))])
        .withColumn("ratio", when(offset < 0, try_divide("units", "rhythm")))
    )
    return (
        _with_recency_weighted_median(
            series, "ratio", LEVEL_HALF_LIFE, per=col("category")
        )
        .filter(offset >= 0)
        .select(
            "category",
            date_add(lit(cutoff), offset).alias("sale_date"),
            col("units").alias("actual_units"),
            coalesce(col("median") * col("rhythm"), lit(0.0)).alias("forecast_units"),
        )
    )


def report_error(forecast: DataFrame) -> ForecastError:
    """Compute and log the total absolute error of ``forecast`` against actual demand."""
    absolute_error = F.abs(col("forecast_units") - col("actual_units"))
    error = ForecastError(
        *forecast.agg(total(absolute_error), total("actual_units")).first()
    )
    log.info("Category demand: %s", error)
    return error


def price_elasticity(facts: DataFrame, min_facts: int = 20) -> DataFrame:
    """Fit ln(quantity) = intercept + elasticity * ln(price) per product by least squares."""
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    coefs = {
        "elasticity": regr_slope(log_quantity, log_price),
        "intercept": regr_intercept(log_quantity, log_price),
    }
    return (
        priced_transactions(facts)
        .filter(col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("fact_rows"),
            *(
                zero_if_below(coef, COEFFICIENT_TOLERANCE).alias(name)
                for name, coef in coefs.items()
            ),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .filter((col("fact_rows") >= min_facts) & col("price_varies"))
        .drop("price_varies")
    )


def _estimate_weekly_seasonality(daily_units: DataFrame) -> list[float]:
    """Return shop-wide weighted median units per weekday, starting with the cutoff's weekday."""
    history = (
        daily_units.filter(col("offset") < 0)
        .groupBy("offset")
        .agg(F.sum("units").alias("units"))
    )
    weekday = pmod("offset", lit(7))
    medians = _with_recency_weighted_median(
        history, "units", SEASONALITY_HALF_LIFE, per=weekday
    )
    median_by_weekday = dict(medians.select(weekday, "median").distinct().collect())
    return [float(median_by_weekday.get(index, 0)) for index in range(7)]


def _with_recency_weighted_median(
    df: DataFrame, value_col: str, half_life: int, per: Column
) -> DataFrame:
    """Add each group's ``median`` of non-null ``value_col``, exponentially weighted by ``offset``."""
    window = Window.partitionBy(per)
    offset = when(isnotnull(value_col), col("offset"))
    weight = F.pow(2, (offset - F.max(offset).over(window)) / half_life)
    reaches_median = (
        F.sum("weight").over(window.orderBy(value_col))
        >= F.sum("weight").over(window) / 2
    )
    return (
        df.withColumn("weight", weight)
        .withColumn("past_half", reaches_median)
        .withColumn(
            "median", F.min(when(col("past_half"), col(value_col))).over(window)
        )
    )
