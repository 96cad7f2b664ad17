"""Approximate distinct customer counts, using one stored theta sketch per category and batch."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from cartledger.operators.catalog import with_current_category
from cartledger.schemas import build_schema
from cartledger.sources.tables import BatchTable
from cartledger.sources.warehouse import Warehouse

# A sketch retains the 2**14 smallest hashes (128 KiB). It is exact up to that cardinality and has
# a standard error of 0.8% above it. Duplicates and row order do not affect the result.
LOG2_ENTRIES = 14

CUSTOMER_SKETCH_SCHEMA = build_schema(
    category="string", sketch="binary", load_date="date"
)


def publish_customer_sketches(
    warehouse: Warehouse,
    transactions: DataFrame,
    raw_catalog: DataFrame,
    load_dates: Collection[date],
) -> None:
    """Write a theta sketch of customer IDs per category for the given batches."""
    purchases = transactions.select("load_date", "product_id", "customer_id")
    customer_purchases = purchases.filter(col("customer_id").isNotNull())
    # Hash the IDs first because theta sketches ignore empty strings, which are valid IDs.
    sketch = theta_sketch_agg(xxhash64("customer_id"), LOG2_ENTRIES)
    sketches = (
        with_current_category(customer_purchases, raw_catalog)
        .groupBy("category", "load_date")
        .agg(sketch.alias("sketch"))
    )
    _get_sketch_table(warehouse).publish(sketches, load_dates)


def estimate_distinct_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers per category, by batch and overall (null ``load_date``)."""
    customer_count = theta_sketch_estimate(theta_union_agg("sketch", LOG2_ENTRIES))
    return (
        _get_sketch_table(warehouse)
        .read()
        .groupingSets(
            [["category", "load_date"], ["category"]], "category", "load_date"
        )
        .agg(customer_count.alias("customers"))
    )


def _get_sketch_table(warehouse: Warehouse) -> BatchTable:
    return warehouse.batch_table("customer_sketches", CUSTOMER_SKETCH_SCHEMA)
