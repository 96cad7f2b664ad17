"""Publish batches to the curated fact and product master tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cartledger.functions.money import amount, total
from cartledger.operators.curation import deduplicate_transactions, product_master
from cartledger.sources.tables import PublishMode
from cartledger.sources.warehouse import Warehouse


def publish_facts(
    warehouse: Warehouse,
    raw_transactions: DataFrame,
    load_dates: Collection[date],
    mode: PublishMode = "replace",
) -> None:
    """Publish the deduplicated transactions for the given batches."""
    warehouse.facts.publish(
        deduplicate_transactions(raw_transactions), load_dates, mode
    )


def publish_master(
    warehouse: Warehouse,
    raw_catalog: DataFrame,
    load_dates: Collection[date],
    mode: PublishMode = "replace",
) -> None:
    """Publish the product master for the given batches, repriced from the current fact table."""
    master = product_master(raw_catalog, warehouse.facts.read_batches(load_dates))
    warehouse.product_master.publish(master, load_dates, mode)


def curate_batches(
    warehouse: Warehouse,
    load_dates: Collection[date],
    mode: PublishMode = "replace",
    raw_transactions: DataFrame | None = None,
    raw_catalog: DataFrame | None = None,
) -> None:
    """Publish the facts for the given batches, then the product master that depends on them.

    The inputs default to the warehouse's raw tables.
    """
    if raw_transactions is None:
        raw_transactions = warehouse.raw_transactions.read()
    if raw_catalog is None:
        raw_catalog = warehouse.raw_catalog.read()
    publish_facts(warehouse, raw_transactions, load_dates, mode)
    publish_master(warehouse, raw_catalog, load_dates, mode)


def compute_curated_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for the curated tables, one row per batch."""
    facts = warehouse.facts.read().select(
        "load_date", lit(1).alias("fact"), amount().alias("amount")
    )
    master = warehouse.product_master.read().select(
        "load_date", lit(1).alias("listing"), "price"
    )
    return (
        facts.unionByName(master, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            count("fact").alias("fact_rows"),
            total("amount").cast("double").alias("revenue"),
            count("listing").alias("master_rows"),
            total("price").cast("double").alias("price_total"),
        )
    )


def compute_warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Compute revenue and the row count of each raw and curated table, one row per batch."""
    raw_tables = {
        "raw_transaction_rows": warehouse.raw_transactions,
        "raw_catalog_rows": warehouse.raw_catalog,
    }
    totals = compute_curated_totals(warehouse)
    for column, table in raw_tables.items():
        counts = table.read().groupBy("load_date").agg(count("*").alias(column))
        totals = totals.join(counts, "load_date", "full")
    return totals.select(
        "load_date", *raw_tables, "fact_rows", "master_rows", "revenue"
    ).fillna(0)
