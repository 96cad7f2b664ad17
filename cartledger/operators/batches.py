"""Batch utilities. A batch is the set of rows that share a ``load_date``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
)

from cartledger.functions.clock import date_literal, is_in_dates


def with_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add a ``load_date`` column. A ``datetime`` is truncated to the date in its own time zone."""
    return df.withColumn("load_date", date_literal(load_date))


def filter_by_load_dates(df: DataFrame, load_dates: Iterable[date]) -> DataFrame:
    """Filter to the given load dates. On a warehouse table this prunes partitions."""
    return df.filter(is_in_dates("load_date", load_dates))


def collect_load_dates(df: DataFrame) -> list[date]:
    """Collect the distinct load dates in ascending order."""
    return collect_distinct_dates(df, "load_date")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct values of a non-null date column (at most one row per day)."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def latest_load_date(df: DataFrame) -> Column:
    """Return the latest load date as a scalar subquery."""
    return df.agg(F.max("load_date")).scalar()


def with_adjacent_dates(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``next_date``, the adjacent load dates in ``batches``."""
    dates = batches.select("load_date").distinct()
    ordered = dates.agg(sort_array(collect_list("load_date")).alias("dates"))
    calendar = ordered.select(
        "dates", posexplode("dates").alias("position", "load_date")
    ).select(
        "load_date",
        get("dates", col("position") - 1).alias("previous_date"),
        get("dates", col("position") + 1).alias("next_date"),
    )
    # Safe to broadcast: at most one row per calendar day, regardless of batch size.
    return df.join(broadcast(calendar), "load_date")


def preview(df: DataFrame, num_rows: int = 10, show: bool = False) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of the latest batch; ``show`` prints them in full."""
    sample = filter_by_load_dates(df, collect_load_dates(df)[-1:]).limit(num_rows)
    if show:
        sample.show(num_rows, truncate=False)
    return sample
