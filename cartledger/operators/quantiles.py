"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

# Each bucket spans about 1% of its values' magnitude, so the full decimal range needs under 20,000.
BUCKETS_PER_LOG_UNIT = 100


def quantile_rank(numerator: int, denominator: int) -> Column:
    """Compute the rank ``ceiling(population * numerator / denominator)`` in integer arithmetic."""
    return expr(f"(population * {numerator} + {denominator - 1}) div {denominator}")


def values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``population`` and the values at the given ranks in ascending order.

    ``histogram`` has a positive ``weight`` for each non-null key and ``value``. Ranks are 1-based
    and may reference the ``population`` column. Values are first counted in log-scale buckets;
    only the buckets that contain a requested rank are then sorted.
    """
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed = histogram.withColumn("band", coalesce(bucket, lit(0)))

    group_window = Window.partitionBy(*keys)
    offset = col("below")
    size = col("band_weight")
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("band_weight"))
        .withColumn("below", F.sum(size).over(group_window.orderBy("band")) - size)
        .withColumn("population", F.sum(size).over(group_window))
        .filter(
            exists(
                array(*ranks.values()),
                lambda rank: rank.between(offset + 1, offset + size),
            )
        )
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        bucketed.join(target_buckets, [*keys, "band"])
        .withColumn("reached", offset + F.sum("weight").over(bucket_window))
        .groupBy(*keys, "population")
        .agg(
            *(
                F.min(when(col("reached") >= rank, value)).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``population`` and ``twice_median``, the sum of the middle two values.

    Doubling the median keeps it exact in the data type of the values.
    """
    middle_ranks = {"lower": quantile_rank(1, 2), "upper": expr("population div 2 + 1")}
    return values_at_ranks(histogram, keys, middle_ranks).select(
        *keys, "population", (col("lower") + col("upper")).alias("twice_median")
    )
