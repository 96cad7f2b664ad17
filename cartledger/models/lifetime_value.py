"""Customer lifetime value (CLV) estimation.

Visits follow the modified beta-geometric / negative binomial (MBG/NBD) model of Batislam, Denizel
and Filiztekin (2007): an active customer buys on random days at a customer-specific rate, and may
churn permanently after each visit with a customer-specific probability.
"""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
)

from cartledger.functions.clock import sale_date
from cartledger.functions.money import amount, revenue
from cartledger.operators.curation import is_purchase
from cartledger.operators.typos import OUTLIER_FACTOR, replace_outliers
from cartledger.session import cached, materialize

# Pseudo-count of visits used to shrink a customer's spend per visit towards the global mean.
PRIOR_VISITS = 3
# Grid search step sizes in natural log space. Each pass tries up to two steps in either direction.
SEARCH_STEPS = (1.0, 0.6, 0.36, 0.2, 0.1, 0.05)


class BetaGeoParams(NamedTuple):
    """Parameters of the gamma (daily visit rate) and beta (churn probability) distributions."""

    rate_shape: float = 1.0
    rate_days: float = 30.0
    leave: float = 1.0
    stay: float = 10.0


def customer_lifetime_value(
    facts: DataFrame,
    today: date,
    horizon_days: float = math.inf,
    mistyped_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return each paying customer's history before ``today`` and their expected future spend.

    ``remaining_spend`` is ``expected_visits`` times ``spend_per_visit``. It is finite because every
    customer eventually churns. Set ``horizon_days`` to limit the forecast horizon.

    ``past_spend`` uses the recorded amounts. For spend per visit, a quantity or price above
    ``mistyped_factor`` times the product's typical value is replaced with that typical value.
    """
    purchases = facts.filter(
        is_purchase() & (col("price") > 0) & (sale_date() < lit(today))
    )
    purchases = purchases.withColumn("recorded", amount())
    customers = (
        replace_outliers(purchases, ["quantity", "price"], mistyped_factor)
        .withColumn("age", datediff(lit(today), sale_date()))
        .groupBy("customer_id")
        .agg(
            (count_distinct("age") - 1).alias("repeats"),
            (F.max("age") - F.min("age")).alias("active_days"),
            (F.max("age") - 1).alias("observed_days"),
            F.sum("recorded").cast("double").alias("past_spend"),
            revenue().cast("double").alias("likely_spend"),
        )
    )
    customers = materialize(customers, "customer-histories")
    params = {
        name: lit(value) for name, value in fit_beta_geo(customers)._asdict().items()
    }

    visits = col("repeats") + 1
    p_active = exp(-_log_one_plus_exp(_churn_log_odds()))
    p_churn = col("leave") / (col("leave") + col("stay") + visits)
    exposure = col("rate_days") + col("observed_days")
    p_survival = (exposure / (exposure + p_churn * horizon_days)) ** (
        col("rate_shape") + visits - 1
    )
    global_mean = customers.agg(F.sum("likely_spend") / F.sum(visits)).scalar()
    spend_per_visit = (col("likely_spend") + PRIOR_VISITS * global_mean) / (
        visits + PRIOR_VISITS
    )
    return (
        customers.withColumns(params)
        .select(
            "customer_id",
            visits.alias("visits"),
            "past_spend",
            p_active.alias("active_probability"),
            (p_active * (1 - p_survival) / p_churn).alias("expected_visits"),
            spend_per_visit.alias("spend_per_visit"),
        )
        .withColumn("remaining_spend", col("expected_visits") * col("spend_per_visit"))
    )


def fit_beta_geo(customers: DataFrame) -> BetaGeoParams:
    """Maximise the likelihood by coarse-to-fine grid search, grouping identical histories."""
    best_params = BetaGeoParams()
    history_counts = customers.groupBy(
        "repeats", "active_days", "observed_days"
    ).count()
    num_partitions = customers.sparkSession.sparkContext.defaultParallelism
    with cached(history_counts.repartition(num_partitions)) as histories:
        # Safe to collect: a customer has at most one visit per day, which bounds the row count.
        repeat_counts = histories.groupBy("repeats").sum("count").collect()
        for step in SEARCH_STEPS if repeat_counts else ():
            grid = histories
            for name, value in best_params._asdict().items():
                candidates = [
                    value * math.exp(step * offset) for offset in range(-2, 3)
                ]
                grid = grid.withColumn(name, explode(lit(candidates)))
            timing_ll_sum = F.sum(col("count") * _timing_log_likelihood())
            _, best_params = max(
                (
                    timing_ll
                    + _count_log_likelihood(BetaGeoParams(*params), repeat_counts),
                    BetaGeoParams(*params),
                )
                for *params, timing_ll in grid.groupBy(*BetaGeoParams._fields)
                .agg(timing_ll_sum)
                .collect()
            )
    return best_params


def _count_log_likelihood(
    params: BetaGeoParams, repeat_counts: list[tuple[int, int]]
) -> float:
    """Sum the log-likelihood terms that depend only on the number of repeat visits."""

    def log_rising_factorial(start: float, num_terms: int) -> float:
        return math.lgamma(start + num_terms) - math.lgamma(start)

    return sum(
        num_customers
        * (
            params.rate_shape * math.log(params.rate_days)
            + log_rising_factorial(params.rate_shape, repeats)
            + log_rising_factorial(params.stay, repeats + 1)
            - log_rising_factorial(params.leave + params.stay, repeats + 1)
        )
        for repeats, num_customers in repeat_counts
    )


def _timing_log_likelihood() -> Column:
    """Return the log-likelihood terms that depend on visit timing."""
    exponent = col("rate_shape") + col("repeats")
    active_ll = -exponent * log(col("rate_days") + col("observed_days"))
    return active_ll + _log_one_plus_exp(_churn_log_odds())


def _churn_log_odds() -> Column:
    repeats = col("repeats")
    rate_days = col("rate_days")
    inactivity = log(
        (rate_days + col("observed_days")) / (rate_days + col("active_days"))
    )
    prior_odds = col("leave") / (col("stay") + repeats)
    return log(prior_odds) + (col("rate_shape") + repeats) * inactivity


def _log_one_plus_exp(value: Column) -> Column:
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
