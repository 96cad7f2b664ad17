"""Curated fact and product master tables, laid out so streaming cost scales with micro-batch size."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cartledger.functions.clock import is_in_dates, time_bucket_index
from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.schemas import (
    PRODUCT_SCHEMA,
    TRANSACTION_SCHEMA,
    conform_to_schema,
    build_schema,
)
from cartledger.sources.keyed_table import KeyedTable
from cartledger.sources.tables import BatchTable

# Maximum number of hour ranges in a scan predicate. Wider ranges only cause extra rows to be read.
MAX_RANGES = 64

LISTING_COLUMNS = (
    "load_date",
    "product_id",
    "product_name",
    "category",
    "listed_price",
)
STREAMED_PRODUCT_SCHEMA = build_schema(
    PRODUCT_SCHEMA, listed_price=PRODUCT_SCHEMA["price"].dataType
)


def event_hour() -> Column:
    """Return the hourly bucket index of ``event_time``, or -1 if it is null."""
    return coalesce(time_bucket_index(col("event_time"), 3600), lit(-1)).alias(
        "event_hour"
    )


class FactTable(BatchTable):
    """The transaction fact table. Streamed rows are sorted by an internal ``event_hour`` column.

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet, but it can for this integer column.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(
            spark,
            name,
            location,
            TRANSACTION_SCHEMA,
            bookkeeping={"event_hour": "long"},
        )

    def append_by_hour(self, df: DataFrame) -> None:
        """Append ``df`` clustered by ``event_hour``, so each Parquet page spans only a few hours."""
        df = df.select("*", event_hour()).hint("rebalance", "load_date", "event_hour")
        self.append(df.sortWithinPartitions("load_date", "event_hour"))

    def read_around(
        self, load_dates: Collection[date], hours: Collection[int]
    ) -> DataFrame:
        """Read a superset of the rows matching the given load dates and event hours.

        Batches published in full have no ``event_hour`` values, so all their rows are read.
        """
        if "event_hour" not in self.spark.table(self.name).columns:
            return self.read_batches(load_dates)
        predicates = (
            f"event_hour BETWEEN {low} AND {high}"
            for low, high in _covering_ranges(hours)
        )
        df = self.read("event_hour").filter(
            " OR ".join(["event_hour IS NULL", *predicates])
        )
        return filter_by_load_dates(df, load_dates).drop("event_hour")


class MasterTable(BatchTable):
    """The product master table. Each batch is either published in full or upserted by a stream.

    A published batch takes precedence over streamed rows until the stream next writes to that date.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(spark, name, location, PRODUCT_SCHEMA)
        self.streamed = KeyedTable(
            spark,
            f"{name}_streamed",
            f"{location}_streamed",
            STREAMED_PRODUCT_SCHEMA,
            LISTING_COLUMNS,
            match_on=["load_date", "product_id"],
            sort_by="load_date",
        )

    def read(self) -> DataFrame:
        """Read all batches, using streamed rows for dates with no published batch."""
        if not self.streamed.has_rows():
            return super().read()
        streamed_df = self.streamed.ensure().read(
            among=~is_in_dates("load_date", super().load_dates())
        )
        return super().read().union(conform_to_schema(streamed_df, PRODUCT_SCHEMA))

    def load_dates(self) -> list[date]:
        """Return the load dates of all published and streamed batches, oldest first."""
        streamed_dates = (
            collect_load_dates(self.streamed.ensure().read())
            if self.streamed.has_rows()
            else []
        )
        return sorted({*super().load_dates(), *streamed_dates})

    def read_batches(self, load_dates: Collection[date]) -> DataFrame:
        """Read the batches for the given load dates."""
        return filter_by_load_dates(self.read(), sorted(load_dates))

    def hand_to_stream(self, load_dates: Collection[date]) -> None:
        """Drop the published partitions for these dates so their streamed rows become visible."""
        for load_date in sorted(set(load_dates).intersection(super().load_dates())):
            self.withdraw_partition(load_date=load_date)


def _covering_ranges(values: Collection[int]) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges covering ``values``, split at the widest gaps."""
    sorted_values = sorted(values)
    gaps = sorted(
        ((high - low, low, high) for low, high in pairwise(sorted_values)), reverse=True
    )
    inner_bounds = [
        bound
        for width, *gap_bounds in gaps[: MAX_RANGES - 1]
        if width > 1
        for bound in gap_bounds
    ]
    bounds = sorted([*sorted_values[:1], *inner_bounds, *sorted_values[-1:]])
    return list(zip(bounds[::2], bounds[1::2], strict=True))
