"""Queries that run each merge from a data directory's raw tables into a scratch warehouse.

The older half of the batches is the initial load, and the newer half is merged incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from cartledger.merges import products, totals, transactions
from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.sources.dataset import raw_catalog, raw_transactions
from cartledger.sources.warehouse import Warehouse


def upsert_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each product."""
    warehouse = Warehouse.scratch(spark)
    sales = raw_transactions(spark, data_dir)
    initial_df, incremental_df = _split_by_load_date(raw_catalog(spark, data_dir))
    products.upsert_current_products(warehouse, initial_df, sales)
    return products.upsert_current_products(warehouse, incremental_df, sales)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity dates (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_by_load_date(raw_catalog(spark, data_dir))
    products.merge_product_history(warehouse, initial_df)
    return products.merge_product_history(warehouse, incremental_df)


def upsert_transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version for each transaction ID."""
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_by_load_date(raw_transactions(spark, data_dir))
    transactions.upsert_transaction_versions(warehouse, initial_df)
    return transactions.upsert_transaction_versions(warehouse, incremental_df)


def merge_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales, each attributed to the first batch that contained it."""
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_by_load_date(raw_transactions(spark, data_dir))
    transactions.merge_first_deliveries(warehouse, initial_df)
    return transactions.merge_first_deliveries(warehouse, incremental_df)


def merge_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per customer."""
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_by_load_date(raw_transactions(spark, data_dir))
    totals.merge_customer_totals(warehouse, initial_df)
    return totals.merge_customer_totals(warehouse, incremental_df)


def restate_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by sale date, including every restatement."""
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_by_load_date(raw_transactions(spark, data_dir))
    totals.restate_daily_revenue(warehouse, initial_df)
    return totals.restate_daily_revenue(warehouse, incremental_df)


def _split_by_load_date(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    dates = collect_load_dates(raw_df)
    midpoint = len(dates) // 2
    return filter_by_load_dates(raw_df, dates[:midpoint]), filter_by_load_dates(
        raw_df, dates[midpoint:]
    )
