"""Entry points that run each data quality check on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartledger.quality import (
    batches,
    catalog,
    corrections,
    prices,
    spellings,
    transactions,
)
from cartledger.quality.deliveries import validate_files
from cartledger.sources.dataset import (
    catalog_files,
    facts,
    job_runs,
    raw_catalog,
    raw_transactions,
    transaction_files,
)
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every file in the transaction and catalog feeds."""
    json_results = validate_files(transaction_files(spark, data_dir), TRANSACTIONS_FEED)
    return json_results.unionByName(
        validate_files(catalog_files(spark, data_dir), CATALOG_FEED)
    )


def transaction_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction batch for duplicates, missing values and numeric anomalies."""
    return batches.transaction_batch_profile(raw_transactions(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch has more or fewer anomalous rows than the preceding batches."""
    return batches.batch_drift(facts(spark, data_dir))


def catalog_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the curation outcomes of the rows in each catalog batch."""
    return batches.catalog_batch_profile(raw_catalog(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of the sales in each batch."""
    return batches.late_arrival_profile(facts(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's raw revenue with its reported revenue."""
    raw_tables = raw_transactions(spark, data_dir), raw_catalog(spark, data_dir)
    return batches.revenue_reconciliation(*raw_tables)


def corrected_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category revenue, excluding redeliveries, superseded versions and double charges."""
    catalog_rows = raw_catalog(spark, data_dir)
    return corrections.corrected_category_revenue(facts(spark, data_dir), catalog_rows)


def batch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw batch was curated exactly once and in the right order."""
    raw_tables = raw_transactions(spark, data_dir), raw_catalog(spark, data_dir)
    return batches.batch_run_status(job_runs(spark, data_dir), *raw_tables)


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that arrived with conflicting values."""
    return transactions.conflicting_transactions(raw_transactions(spark, data_dir))


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated within a minute under a different transaction id."""
    return transactions.suspected_double_charges(raw_transactions(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose product is missing from their batch's product master."""
    return transactions.orphan_sales(
        facts(spark, data_dir), raw_catalog(spark, data_dir)
    )


def price_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the list prices that the product master overrides."""
    return prices.price_repair_audit(
        facts(spark, data_dir), raw_catalog(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid prices that are far from the product's median."""
    return prices.price_outliers(facts(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between consecutive catalog snapshots."""
    return catalog.catalog_changes(raw_catalog(spark, data_dir))


def fill_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing names and categories in the catalog."""
    return catalog.fill_catalog_gaps(raw_catalog(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return catalog.duplicate_listings(raw_catalog(spark, data_dir))


def miskeyed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer ids with inconsistent case or whitespace."""
    return spellings.miskeyed_ids(facts(spark, data_dir))


def misspelled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare categories that are likely misspellings of a common one."""
    return spellings.misspelled_categories(raw_catalog(spark, data_dir))
