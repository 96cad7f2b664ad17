"""Rankings and running totals that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cartledger.operators.joins import lookup
from cartledger.schemas import MONEY_TOTAL
from cartledger.session import materialize

# Groups of up to this many rows are sorted in one task. Affects performance only, not results.
SKEWED_GROUP_THRESHOLD = 50_000


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, overall or in each group of ``per``."""
    if per:
        return ranked_top_k(df, order_by, k, per).drop("place")
    return df.orderBy(*order_by).limit(k)


def ranked_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle too, so a group sends at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_previous_row(
    df: DataFrame,
    order_by: Sequence[str],
    per: Sequence[str],
    skew_threshold: int = SKEWED_GROUP_THRESHOLD,
) -> DataFrame:
    """Add ``previous``, the preceding row's ``order_by`` columns within each group of ``per``.

    ``order_by`` must have no ties. To avoid sorting a skewed group in one task, it is range
    partitioned, numbered and self-joined on consecutive row numbers.
    """
    sort_key = struct(*order_by)
    lagged = lag(sort_key).over(Window.partitionBy(*per).orderBy(*order_by))
    skewed_keys = df.groupBy(*per).count().filter(col("count") > skew_threshold)
    if skewed_keys.isEmpty():
        return df.withColumn("previous", lagged)

    numbered = with_running_total(
        lookup(df, skewed_keys, list(per), "semi"), [*per, *order_by], lit(1)
    )
    shifted = numbered.select(
        *per, (col("place") + 1).alias("place"), sort_key.alias("previous")
    )
    skewed_df = numbered.join(shifted, [*per, "place"], "left").select(
        *df.columns, "previous"
    )
    unskewed_df = lookup(df, skewed_keys, list(per), "anti").withColumn(
        "previous", lagged
    )
    return skewed_df.unionByName(unskewed_df)


def materialize_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Materialize ``df`` with a global row number in ``place``. ``order_by`` must have no ties.

    This takes one shuffle and one write: each range partition is numbered as it is sorted.
    """
    partitioned = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    # The lower 33 bits of this id hold the row index within the partition.
    local_row_number = monotonically_increasing_id() % (1 << 33) + 1
    position_cols = {"range_id": spark_partition_id(), "in_range": local_row_number}
    partitioned = materialize(partitioned.withColumns(position_cols), "numbered")
    row_offsets = _range_prefix_sums(
        dict(partitioned.groupBy("range_id").count().collect())
    )
    row_number = row_offsets[col("range_id")] + col("in_range")
    return partitioned.select(*df.columns, row_number.alias("place"))


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column | str
) -> DataFrame:
    """Add a global row number (``place``), ``running_total`` and ``grand_total``.

    The rows are range partitioned evenly. Each partition is numbered and summed independently,
    then offset by the preceding partitions. ``order_by`` must have no ties.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_id", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them the same across both reads.
    partitioned = materialize(partitioned, "ranges")

    # Safe to collect: one row per partition, regardless of input size.
    subtotals = partitioned.groupBy("range_id").agg(count("*"), F.sum(value)).collect()
    row_offsets = _range_prefix_sums(
        {range_id: size for range_id, size, _ in subtotals}
    )
    total_offsets = _range_prefix_sums(
        {range_id: subtotal for range_id, _, subtotal in subtotals}
    )

    partition_id = col("range_id")
    window = Window.partitionBy(partition_id).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partitioned.select(
        *df.columns,
        (row_offsets[partition_id].cast("long") + F.row_number().over(window)).alias(
            "place"
        ),
        (total_offsets[partition_id] + F.sum(value).over(running_window)).alias(
            "running_total"
        ),
        element_at(total_offsets, -1).alias("grand_total"),
    )


def _range_prefix_sums(subtotals: Mapping[int, int | Decimal]) -> Column:
    """Return an array of exclusive prefix sums indexed by range id, followed by the grand total."""
    range_ids = range(max(subtotals, default=0) + 1)
    with localcontext(prec=MONEY_TOTAL.precision):
        return lit(
            list(accumulate((subtotals.get(i, 0) for i in range_ids), initial=0))
        )
