"""Single-pass transaction summaries: quantiles, heavy hitters and samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from cartledger.functions.hashing import hash_columns
from cartledger.functions.money import amount
from cartledger.operators.ranking import top_k

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, a frequent-items sketch has a maximum error of about 0.01% of the rows.
TRACKED_IDS = 24_000
HEAVY_HITTER_THRESHOLD = 0.001
# Merge sketches in two stages so that no single task receives a sketch from every scan task.
MERGE_GROUPS = 1024


def amount_quantiles(facts: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate amount quantiles by batch and overall (null ``load_date``).

    Each estimate is an observed amount whose rank is within ``rank_error`` of the target rank.
    """
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        facts.select("load_date", amount().cast("double").alias("amount"))
        .filter(col("amount").isNotNull())
        .rollup("load_date")
        .agg(
            count("*").alias("amounts"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(raw_transactions: DataFrame) -> DataFrame:
    """Return products and customers appearing in about 0.1% of rows or more, with estimated counts.

    Counts are never underestimated, so no ID above the threshold is missed.
    """
    ids = raw_transactions.select(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        col("product_id").alias("product"),
        col("customer_id").alias("customer"),
    ).unpivot("merge_group", ["product", "customer"], "id_kind", "id_value")
    max_items_tracked = lit(TRACKED_IDS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("id_value"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Set k to twice the maximum possible number of heavy hitters so the limit never drops one.
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / HEAVY_HITTER_THRESHOLD))
    )
    return (
        ids.groupBy("id_kind", "merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("all_rows"))
        .groupBy("id_kind")
        .agg(merged_sketch.alias("sketch"), F.sum("all_rows").alias("all_rows"))
        .select(
            "id_kind", inline(top_items).alias("id_value", "row_estimate"), "all_rows"
        )
        .filter(col("id_value").isNotNull())
        .filter(col("row_estimate") / col("all_rows") >= HEAVY_HITTER_THRESHOLD)
        .drop("all_rows")
    )


def audit_sample(facts: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` fact rows per batch by selecting those with the smallest hashes.

    The sample is deterministic for a given input and ``seed``, regardless of row order.
    """
    hashed_df = facts.withColumn("ticket", hash_columns(facts.columns, seed))
    return top_k(hashed_df, ["ticket", *facts.columns], size, per=["load_date"]).drop(
        "ticket"
    )
