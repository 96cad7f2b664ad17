"""Entry points that run each batch job on a data directory, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.batches import collect_load_dates, preview
from cartledger.operators.curation import (
    deduplicate_listings,
    highest_paid_prices,
    product_master,
)
from cartledger.plans.curate import (
    curate_batches,
    compute_curated_totals,
    publish_facts,
)
from cartledger.plans.ingest import ingest_lines, quarantine_lines
from cartledger.plans.replay import replay_runs
from cartledger.sources.database import Database, new_table_name
from cartledger.sources.dataset import (
    facts,
    job_runs,
    raw_catalog,
    raw_transactions,
    transaction_lines,
)
from cartledger.sources.warehouse import Warehouse


def ingest_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON Lines feed and return the raw transactions table."""
    warehouse = Warehouse.scratch(spark)
    ingest_lines(warehouse, transaction_lines(spark, data_dir))
    return warehouse.raw_transactions.read()


def quarantine_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the JSON Lines feed and return them with rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_lines(warehouse, transaction_lines(spark, data_dir))
    return warehouse.quarantine.read()


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every batch and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    transactions = raw_transactions(spark, data_dir)
    publish_facts(warehouse, transactions, collect_load_dates(transactions))
    return warehouse.facts.read()


def valid_distinct_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated catalog rows for the product master, before repricing."""
    return deduplicate_listings(raw_catalog(spark, data_dir))


def max_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price paid per product and batch, used to reprice the product master."""
    return highest_paid_prices(raw_transactions(spark, data_dir))


def build_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every batch that has a catalog and return the product master."""
    warehouse = Warehouse.scratch(spark)
    transactions = raw_transactions(spark, data_dir)
    catalog = raw_catalog(spark, data_dir)
    curate_batches(
        warehouse,
        collect_load_dates(catalog),
        raw_transactions=transactions,
        raw_catalog=catalog,
    )
    return warehouse.product_master.read()


def replay_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged append-mode runs and return control totals for the curated tables."""
    warehouse = Warehouse.scratch(spark)
    raw_inputs = raw_transactions(spark, data_dir), raw_catalog(spark, data_dir)
    replay_runs(warehouse, job_runs(spark, data_dir), *raw_inputs)
    return compute_curated_totals(warehouse)


def read_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw table, reopen it from its location alone and return the latest batch."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_transactions.load(raw_transactions(spark, data_dir))
    reopened = Warehouse.scratch(spark, warehouse.location)
    return reopened.raw_transactions.read_latest_batch()


def preview_batch(spark: SparkSession, data_dir: str, show: bool = False) -> DataFrame:
    """Return ten rows from the latest raw batch."""
    return preview(raw_transactions(spark, data_dir), show=show)
