"""Estimation of late-arriving sales using the actuarial chain-ladder method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    product,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from cartledger.functions.clock import date_literal, sale_date
from cartledger.functions.money import revenue
from cartledger.functions.picking import first_by, nulls_last
from cartledger.operators.batches import collect_load_dates
from cartledger.schemas import SALE_COLUMNS
from cartledger.session import materialize


def outstanding_sales(facts: DataFrame) -> DataFrame:
    """Return arrived and estimated outstanding sales, grouped by the batch they were due in.

    A sale is due in the first batch on or after its sale date. Development factors are estimated
    from how older batches' sales grew with each subsequent batch, and newer batches are projected
    using their remaining factors. The factors are based on row counts, so a mistyped price cannot
    distort them. Each sale is counted once, at its first delivery: redeliveries and corrections
    are not late arrivals.
    """
    load_dates = array(*map(date_literal, collect_load_dates(facts))).cast(
        "array<date>"
    )

    def get_batch_index(date_col: str) -> Column:
        return size(F.filter(load_dates, lambda load_date: load_date < col(date_col)))

    arrivals = (
        _first_deliveries(facts)
        .filter(sale_date() <= col("load_date"))
        .groupBy("load_date", sale_date().alias("day"))
        .agg(count("*").alias("facts"), revenue().alias("revenue"))
        .withColumn("due", get_batch_index("day"))
        .groupBy("due", (get_batch_index("load_date") - col("due")).alias("delay"))
        .agg(F.sum("facts").alias("facts"), F.sum("revenue").alias("revenue"))
        .withColumn("age", size(load_dates) - 1 - col("due"))
    )
    arrivals = materialize(arrivals, "arrivals")
    late_arrival_ratio = zeroifnull("share_to_come")
    return (
        arrivals.groupBy("due", "age")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .join(_estimate_late_arrival_ratios(arrivals), "age", "left")
        .select(
            get(load_dates, col("due")).alias("due_date"),
            col("facts").alias("arrived_facts"),
            col("revenue").alias("arrived_revenue"),
            (col("facts") * late_arrival_ratio).alias("outstanding_facts"),
            (col("revenue") * late_arrival_ratio).alias("outstanding_revenue"),
        )
    )


def _first_deliveries(facts: DataFrame) -> DataFrame:
    """Return each sale's first delivery. Rows with a null ID are deduplicated by value."""
    fallback_key = when(isnull("transaction_id"), struct(*SALE_COLUMNS))
    columns = ("load_date", "event_time", "quantity", "price")
    first_delivery = first_by(struct(*columns), list(map(nulls_last, columns))).alias(
        "first"
    )
    return (
        facts.groupBy("transaction_id", fallback_key)
        .agg(first_delivery)
        .select("first.*")
    )


def _estimate_late_arrival_ratios(arrivals: DataFrame) -> DataFrame:
    """Estimate the ratio of outstanding to arrived facts for each ``age``, measured in batches."""
    all_delays = explode(sequence(lit(0), "age")).alias("delay")
    cumulative_window = Window.partitionBy("due").orderBy("delay")
    development_factors = (
        arrivals.select("due", "age")
        .distinct()
        .select("due", all_delays)
        .join(arrivals, ["due", "delay"], "left")
        .fillna({"facts": 0})
        .withColumn(
            "arrived_before", F.sum("facts").over(cumulative_window) - col("facts")
        )
        .filter(col("arrived_before") > 0)
        .groupBy("delay")
        .agg((1 + F.sum("facts") / F.sum("arrived_before")).alias("factor"))
    )
    return (
        development_factors.withColumn(
            "age", explode(sequence(lit(0), col("delay") - 1))
        )
        .groupBy("age")
        .agg((product("factor") - 1).alias("share_to_come"))
    )
