"""Maintain product master prices from the catalog and transaction streams."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cartledger.functions.clock import is_in_dates
from cartledger.operators.batches import collect_load_dates
from cartledger.operators.curation import highest_paid_prices, valid_catalog_rows
from cartledger.operators.joins import lookup
from cartledger.schemas import MONEY, build_schema
from cartledger.sources.curated import LISTING_COLUMNS
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.runner import StreamRunConfig

BATCH_PRODUCT_KEY = ["load_date", "product_id"]
PAID_PRICE_SCHEMA = build_schema(
    load_date="date", product_id="string", observed_price=MONEY
)


def reprice_on_arrival(
    warehouse: Warehouse,
    catalog: DataFrame,
    transactions: DataFrame,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Start a query that updates ``warehouse.product_master`` from both streams.

    A product's catalog rows and transactions may arrive in either order. Both streams run as
    one query, so they share a checkpoint and the master has a single writer.
    """
    paid_prices = transactions.select(*BATCH_PRODUCT_KEY, "price")
    return run_config.start(
        union_feeds(catalog, paid_prices), partial(update_master, warehouse)
    )


def union_feeds(catalog: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union the catalog and transactions, flagging catalog rows with ``is_listing``."""
    sales = transactions.withColumn("is_listing", lit(False))
    return catalog.withColumn("is_listing", lit(True)).unionByName(sales, True)


def update_master(warehouse: Warehouse, arrival: DataFrame, load_id: str) -> list[date]:
    """Apply one micro-batch from :func:`union_feeds` and return the affected load dates.

    Only increased paid prices and new or changed master rows are written.
    """
    master = warehouse.product_master.streamed.ensure()
    load_dates = collect_load_dates(arrival)
    prices = warehouse.keyed_table(
        "paid_prices", PAID_PRICE_SCHEMA, BATCH_PRODUCT_KEY, sort_by="load_date"
    )
    date_filter = is_in_dates("load_date", load_dates)
    is_listing = col("is_listing")
    prices.merge(
        highest_paid_prices(arrival.filter(~is_listing)),
        _filter_price_increases,
        load_id,
        date_filter,
    )

    new_listings = valid_catalog_rows(arrival.filter(is_listing))
    new_listings = new_listings.withColumnRenamed("price", "listed_price").select(
        *LISTING_COLUMNS
    )
    listings = (
        master.read(matching=arrival, among=date_filter)
        .unionByName(new_listings, allowMissingColumns=True)
        .groupBy(*LISTING_COLUMNS)
        .agg(F.max("price").alias("stored_price"))
    )
    changed_listings = (
        lookup(
            listings,
            prices.read(matching=arrival, among=date_filter),
            BATCH_PRODUCT_KEY,
            "left",
        )
        .withColumn("price", coalesce("observed_price", "listed_price"))
        .filter(~col("price").eqNullSafe(col("stored_price")))
    )
    master.upsert(changed_listings, load_id)
    warehouse.product_master.hand_to_stream(load_dates)
    return load_dates


def _filter_price_increases(stored: DataFrame, offered: DataFrame) -> DataFrame:
    previous_prices = stored.withColumnRenamed("observed_price", "before")
    joined = offered.join(previous_prices, BATCH_PRODUCT_KEY, "left")
    return joined.filter(col("observed_price") > zeroifnull("before"))
