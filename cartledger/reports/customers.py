"""Customer behaviour reports.

A guest account can hold a large share of all purchases. To limit skew, each report aggregates
first, so windows partitioned by customer only cover a small number of days or half-hour buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    median,
    months_between,
    sequence,
    size,
    struct,
    when,
)

from cartledger.functions.clock import (
    sale_date,
    sale_month,
    seconds_interval,
    time_bucket_index,
)
from cartledger.functions.money import as_double, safe_divide, revenue
from cartledger.operators.batches import latest_load_date
from cartledger.operators.curation import is_purchase
from cartledger.operators.quantiles import quantile_rank, values_at_ranks
from cartledger.schemas import MONEY_TOTAL
from cartledger.session import materialize

RFM_SCORES = 5
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def compute_customer_metrics(purchases: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each customer's days since last purchase, checkout count and exact spend."""
    return (
        purchases.groupBy("customer_id")
        .agg(
            F.max(sale_date()).alias("last_day"),
            count_distinct("event_time").alias("frequency"),
            revenue().alias("spend"),
        )
        .select(
            "customer_id",
            datediff(as_of_date, "last_day").alias("recency_days"),
            "frequency",
            "spend",
        )
    )


def customer_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score depends only on which quintile boundaries a value exceeds. Comparing each customer with
    the twelve exact boundaries therefore avoids a global ranking.
    """
    customers = compute_customer_metrics(
        facts.filter(is_purchase()), latest_load_date(facts)
    )
    customers = materialize(customers, "customer-measures")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend"),
    }
    histogram = (
        customers.select(
            *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .agg(count("*").alias("weight"))
    )
    ranks = {
        f"boundary_{k}": quantile_rank(k, RFM_SCORES) for k in range(1, RFM_SCORES)
    }
    boundaries = values_at_ranks(histogram, ["score"], ranks).agg(
        map_from_entries(collect_list(struct("score", array(*ranks))))
    )

    def compute_score(name: str) -> Column:
        exceeded = F.filter(
            col("boundaries")[name], lambda boundary: metrics[name] > boundary
        )
        return (size(exceeded) + 1).alias(name)

    return customers.withColumn("boundaries", boundaries.scalar()).select(
        "customer_id",
        "recency_days",
        "frequency",
        as_double("spend"),
        *map(compute_score, metrics),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    customer_months = (
        facts.filter(is_purchase())
        .groupBy("customer_id", sale_month().alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # Every member buys in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        safe_divide(col("customers"), col("cohort_size")).alias("retention"),
        as_double("revenue"),
    )


def purchase_days(facts: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``day`` pairs of all purchases."""
    return (
        facts.filter(is_purchase())
        .select("customer_id", sale_date().alias("day"))
        .distinct()
    )


def repurchase_intervals(facts: DataFrame) -> DataFrame:
    """Summarize the gaps between each repeat customer's purchase days and flag those overdue."""
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        purchase_days(facts)
        .withColumn("gap", datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("purchase_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("day").alias("last_day"),
        )
        .filter(col("purchase_days") >= 2)
        .withColumn("days_since_last", datediff(latest_load_date(facts), "last_day"))
        .withColumn("overdue", col("days_since_last") > col("longest_gap"))
        .drop("last_day")
    )


def shopping_sessions(facts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each customer's purchases, splitting on gaps longer than ``gap_seconds``."""
    # Purchases in a gap-sized time bucket always share a session, so they can be pre-aggregated.
    buckets = (
        facts.filter(is_purchase())
        .groupBy(
            "customer_id",
            time_bucket_index(col("event_time"), gap_seconds).alias("slot"),
        )
        .agg(
            F.min("event_time").alias("opened"),
            F.max("event_time").alias("closed"),
            count_distinct("event_time").alias("checkouts"),
            count("*").alias("purchases"),
            revenue().alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap = col("opened") - lag("closed").over(customer_window)
    start = when(gap <= seconds_interval(gap_seconds), None).otherwise(col("opened"))
    return (
        buckets.withColumn("start", start)
        .withColumn("session_start", F.max("start").over(customer_window))
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("closed").alias("session_end"),
            F.sum("checkouts").alias("checkouts"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def rolling_active_customers(facts: DataFrame) -> DataFrame:
    """Count new customers and rolling 1-, 7- and 28-day active customers for each day with sales.

    On any given day, only a customer's latest purchase is counted. This turns distinct counts into
    sums, so customers can be aggregated before rows are exploded over the following days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    days_until_next = datediff(lead("day").over(customer_window), "day")
    customer_counts = (
        purchase_days(facts)
        .withColumn("is_new", lag("day").over(customer_window).isNull())
        .withColumn(
            "days_as_latest", least(days_until_next, lit(max(ACTIVITY_WINDOW_DAYS)))
        )
        .groupBy("day", "days_as_latest")
        .agg(count("*").alias("customers"), count_if("is_new").alias("newcomers"))
    )
    age_days = col("age")
    return (
        customer_counts.withColumn(
            "age", explode(sequence(lit(0), col("days_as_latest") - 1))
        )
        .groupBy(date_add("day", age_days).alias("sale_date"))
        .agg(
            F.sum(when(age_days == 0, col("newcomers"))).alias("new_customers"),
            *(
                F.sum(when(age_days < days, col("customers"))).alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
        )
        .filter(col("active_1d").isNotNull())
    )
