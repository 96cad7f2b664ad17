"""Entry points that run the approximate queries on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.sketches import customers, redeliveries, summaries
from cartledger.sources.dataset import facts, raw_catalog, raw_transactions
from cartledger.sources.warehouse import Warehouse


def approx_category_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category, by batch and overall."""
    warehouse = Warehouse.scratch(spark)
    transactions = raw_transactions(spark, data_dir)
    catalog = raw_catalog(spark, data_dir)
    customers.publish_customer_sketches(
        warehouse, transactions, catalog, collect_load_dates(transactions)
    )
    return customers.estimate_distinct_customers(warehouse)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts, by batch and overall."""
    return summaries.amount_quantiles(facts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products and customers in the raw feed."""
    return summaries.heavy_hitters(raw_transactions(spark, data_dir))


def screen_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch's transaction IDs, flagging those possibly seen in earlier batches."""
    warehouse = Warehouse.scratch(spark)
    transactions = raw_transactions(spark, data_dir)
    if load_dates := collect_load_dates(transactions):
        redeliveries.store_bloom_filter(
            warehouse,
            filter_by_load_dates(transactions, load_dates[:-1]),
            load_dates[-1],
        )
    return redeliveries.probe_bloom_filter(
        warehouse, filter_by_load_dates(transactions, load_dates[-1:])
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of fact rows from each batch."""
    return summaries.audit_sample(facts(spark, data_dir))
