"""Curation rules that transform raw rows into facts and the product master.

Each rule applies per batch and can process multiple batches at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cartledger.operators.joins import lookup
from cartledger.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA


def deduplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Build the facts by dropping exact duplicate transactions within each batch.

    Rows that share an id but differ in other columns are kept, as is a sale loaded on two dates.
    """
    return raw_transactions.select(*TRANSACTION_SCHEMA.names).distinct()


def valid_catalog_rows(raw_catalog: DataFrame) -> DataFrame:
    """Drop catalog rows with a negative or null price. A price of zero is valid."""
    return raw_catalog.filter(col("price") >= 0)


def deduplicate_listings(raw_catalog: DataFrame) -> DataFrame:
    """Return each batch's distinct valid catalog rows: the product master before repricing."""
    return valid_catalog_rows(raw_catalog).select(*PRODUCT_SCHEMA.names).distinct()


def priced_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have a product id and a positive price."""
    return transactions.filter((col("price") > 0) & col("product_id").isNotNull())


def highest_paid_prices(transactions: DataFrame) -> DataFrame:
    """Compute ``observed_price``, the highest positive price paid per load date and product."""
    return (
        priced_transactions(transactions)
        .groupBy("load_date", "product_id")
        .agg(F.max("price").alias("observed_price"))
    )


def reprice(listings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Replace each listed price by the highest price paid in its batch, if there is one."""
    return (
        lookup(
            listings,
            highest_paid_prices(transactions),
            ["load_date", "product_id"],
            "left",
        )
        .withColumn("price", coalesce("observed_price", "price"))
        .select(*listings.columns)
    )


def product_master(raw_catalog: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build one repriced catalog snapshot per batch. Duplicates created by repricing are kept."""
    return reprice(deduplicate_listings(raw_catalog), transactions)


def is_purchase() -> Column:
    """Match rows with a positive quantity (not returns) and a non-null customer and event time."""
    return (
        (col("quantity") > 0)
        & col("customer_id").isNotNull()
        & col("event_time").isNotNull()
    )
