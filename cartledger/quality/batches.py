"""Batch-level data quality profiles and checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cartledger.functions.clock import sale_date
from cartledger.functions.money import amount, total
from cartledger.operators.batches import with_adjacent_dates
from cartledger.operators.curation import deduplicate_listings
from cartledger.operators.quantiles import quantile_rank
from cartledger.operators.run_log import CURATE_JOB, MASTER_JOB, get_successful_runs
from cartledger.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA


def transaction_batch_profile(raw_transactions: DataFrame) -> DataFrame:
    """Count raw rows, facts, and facts with null or anomalous values per batch."""
    return (
        _count_duplicates(raw_transactions, TRANSACTION_SCHEMA.names)
        .groupBy("load_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("fact_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in _anomaly_conditions().items()
            ),
            count_distinct("customer_id").alias("customers"),
            count_distinct("product_id").alias("products"),
        )
    )


def batch_drift(facts: DataFrame, max_deviation: float = 4.0) -> DataFrame:
    """Compare each batch's rate of each anomaly type with the rate across all earlier batches.

    ``deviation`` is the two-proportion z-score, or null when no comparison is possible. A batch is
    flagged as ``drifted`` when its magnitude exceeds ``max_deviation``, for example after an
    upstream export changes.
    """
    counts = (
        facts.groupBy("load_date")
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in _anomaly_conditions().items()
            ),
        )
        .unpivot(["load_date", "fact_rows"], None, "oddity", "odd_rows")
    )
    prior_window = Window.partitionBy("oddity").orderBy("load_date")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    anomaly_count = col("odd_rows")
    row_count = col("fact_rows")
    prior_anomalies = F.sum(anomaly_count).over(prior_window)
    prior_rows = F.sum(row_count).over(prior_window)
    pooled_rate = (anomaly_count + prior_anomalies) / (row_count + prior_rows)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prior_rows)
    )
    return counts.select(
        "load_date",
        "oddity",
        (anomaly_count / row_count).alias("share"),
        (prior_anomalies / prior_rows).alias("earlier_share"),
        try_divide(
            anomaly_count / row_count - prior_anomalies / prior_rows, standard_error
        ).alias("deviation"),
    ).withColumn("drifted", zeroifnull(F.abs("deviation")) > max_deviation)


def catalog_batch_profile(raw_catalog: DataFrame) -> DataFrame:
    """Count catalog rows by curation outcome, and dropped or duplicated products, per batch."""
    price, copies = col("price"), col("copies")
    row_counts = {
        "raw_rows": total(copies),
        "null_price_rows": total(when(price.isNull(), copies)),
        "negative_price_rows": total(when(price < 0, copies)),
        "repeated_rows": total(when(price >= 0, copies - 1)),
        "master_rows": count_if(price >= 0),
        "zero_price_rows": count_if(price == 0),
        "unnamed_rows": count_if((price >= 0) & isnull("product_name")),
    }
    has_product_id = col("product_id").isNotNull()
    return (
        _count_duplicates(raw_catalog, PRODUCT_SCHEMA.names)
        .groupBy("load_date", "product_id")
        .agg(*(count.alias(name) for name, count in row_counts.items()))
        .groupBy("load_date")
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            count_if(has_product_id & (col("master_rows") == 0)).alias("lost_products"),
            count_if(has_product_id & (col("master_rows") > 1)).alias(
                "doubled_products"
            ),
        )
    )


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Profile arrival lag in days per batch and count late facts that missed an earlier batch."""
    lag, fact_count = col("lag"), col("count")
    # Lags are whole days, so a batch of any size aggregates to a small histogram.
    histogram = (
        facts.filter(col("event_time").isNotNull())
        .groupBy("load_date", datediff("load_date", sale_date()).alias("lag"))
        .count()
    )
    batch_window = Window.partitionBy("load_date")
    is_late = lag > datediff("load_date", "previous_date")
    quantiles = {"median_lag": quantile_rank(1, 2), "p99_lag": quantile_rank(99, 100)}
    return (
        with_adjacent_dates(histogram, facts)
        .withColumn("reached", F.sum(fact_count).over(batch_window.orderBy(lag)))
        .withColumn("population", F.sum(fact_count).over(batch_window))
        .groupBy("load_date")
        .agg(
            F.sum(fact_count).alias("timed_facts"),
            total(when(is_late, fact_count)).alias("late_facts"),
            total(when(lag < 0, fact_count)).alias("future_facts"),
            *(
                F.min(when(col("reached") >= rank, lag)).alias(name)
                for name, rank in quantiles.items()
            ),
            F.max(lag).alias("max_lag"),
        )
    )


def revenue_reconciliation(
    raw_transactions: DataFrame, raw_catalog: DataFrame
) -> DataFrame:
    """Reconcile raw revenue with the revenue in the category report, per batch.

    Duplicates and sales of unknown products are dropped. The rest count once per master row.
    """
    sales = (
        _count_duplicates(raw_transactions, TRANSACTION_SCHEMA.names)
        .groupBy("load_date", "product_id")
        .agg(
            total(amount() * col("copies")).alias("delivered"),
            total(amount()).alias("curated"),
        )
    )
    master_counts = deduplicate_listings(raw_catalog).groupBy("product_id").count()
    curated_revenue = col("curated")
    fanout = col("count")
    metric_exprs = {
        "raw_revenue": total("delivered"),
        "repeated_revenue": total("delivered") - total(curated_revenue),
        "fact_revenue": total(curated_revenue),
        "unknown_revenue": total(when(fanout.isNull(), curated_revenue)),
        "multiplied_revenue": total(curated_revenue * (fanout - 1)),
        "reported_revenue": total(curated_revenue * fanout),
    }
    return (
        sales.join(master_counts, "product_id", "left")
        .groupBy("load_date")
        .agg(*(expr.cast("double").alias(name) for name, expr in metric_exprs.items()))
    )


def batch_run_status(
    job_runs: DataFrame, raw_transactions: DataFrame, raw_catalog: DataFrame
) -> DataFrame:
    """Classify each raw batch's job as ``missed``, ``repeated``, ``too_early`` or ``ok``."""
    job = col("job_name")
    started_at = col("run_time")
    batches = (
        raw_transactions.select(lit(CURATE_JOB).alias("job_name"), "load_date")
        .union(raw_catalog.select(lit(MASTER_JOB), "load_date"))
        .groupBy("job_name", "load_date")
        .agg(F.count("*").alias("raw_rows"))
    )
    runs = (
        get_successful_runs(job_runs)
        .groupBy("job_name", "load_date")
        .agg(F.count("*").alias("runs"), F.min("run_time").alias("run_time"))
    )
    batch_window = Window.partitionBy("load_date")
    has_transactions = bool_or(job == CURATE_JOB).over(batch_window)
    curated_at = F.min(when(job == CURATE_JOB, started_at)).over(batch_window)
    status = (
        when(col("runs") == 0, "missed")
        .when(col("runs") > 1, "repeated")
        .when((job == CURATE_JOB) | ~has_transactions | (curated_at < started_at), "ok")
        .otherwise("too_early")
    )
    return (
        batches.join(runs, ["job_name", "load_date"], "left")
        .fillna({"runs": 0})
        .select("job_name", "load_date", "raw_rows", "runs", status.alias("status"))
    )


def _anomaly_conditions() -> dict[str, Column]:
    return {
        "null_ids": isnull("transaction_id"),
        "null_customers": isnull("customer_id"),
        "null_products": isnull("product_id"),
        "null_times": isnull("event_time"),
        "null_amounts": isnull("quantity") | isnull("price"),
        "negative_quantities": col("quantity") < 0,
        "nonpositive_prices": col("price") <= 0,
    }


def _count_duplicates(raw_df: DataFrame, columns: list[str]) -> DataFrame:
    return raw_df.groupBy(*columns).agg(F.count("*").alias("copies"))
