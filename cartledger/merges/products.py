"""Current and historical product tables, updated incrementally from catalog snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from cartledger.functions.picking import first_by, last_by, date_desc_key
from cartledger.operators.catalog import valid_listings, listing_sort_keys
from cartledger.operators.curation import reprice
from cartledger.schemas import MONEY, build_schema
from cartledger.sources.warehouse import Warehouse

PRODUCT_ATTRIBUTES = ("product_name", "category", "price")

CURRENT_PRODUCT_SCHEMA = build_schema(
    product_id="string",
    product_name="string",
    category="string",
    price=MONEY,
    first_load_date="date",
    last_load_date="date",
)

PRODUCT_VERSION_SCHEMA = build_schema(
    product_id="string",
    version_number="integer",
    product_name="string",
    category="string",
    price=MONEY,
    valid_from="date",
    valid_to="date",
    last_seen="date",
)


def upsert_current_products(
    warehouse: Warehouse, raw_catalog: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Upsert catalog batches into ``current_products``, keeping one repriced row per product.

    ``transactions`` must cover the same batches. Products absent from the catalog batches are
    unchanged, and an older batch never overwrites a newer row. Returns the updated table.
    """
    latest_attributes = first_by(
        struct(*PRODUCT_ATTRIBUTES), [date_desc_key("load_date"), *listing_sort_keys()]
    )
    latest_listings = (
        valid_listings(raw_catalog)
        .groupBy("product_id")
        .agg(
            latest_attributes.alias("newest"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("load_date"),
        )
        .select("product_id", "newest.*", "first_load_date", "load_date")
    )
    updates = reprice(latest_listings, transactions).withColumnRenamed(
        "load_date", "last_load_date"
    )
    table = warehouse.keyed_table(
        "current_products", CURRENT_PRODUCT_SCHEMA, key=["product_id"]
    )
    table.merge(updates, _merge_latest_products)
    return table.read()


def merge_product_history(warehouse: Warehouse, raw_catalog: DataFrame) -> DataFrame:
    """Merge catalog batches into the SCD Type 2 ``product_history`` table and return it.

    Batches must arrive in chronological order: history is never rewritten, so listings dated on or
    before the product's ``last_seen`` are ignored. ``valid_to`` is exclusive.
    """
    listings = (
        valid_listings(raw_catalog)
        .groupBy("product_id", col("load_date").alias("valid_from"))
        .agg(first_by(struct(*PRODUCT_ATTRIBUTES), listing_sort_keys()).alias("winner"))
        .select(
            "product_id", "winner.*", "valid_from", col("valid_from").alias("last_seen")
        )
    )
    table = warehouse.keyed_table(
        "product_history",
        PRODUCT_VERSION_SCHEMA,
        key=["product_id", "version_number"],
        match_on=["product_id"],
    )
    table.merge(listings, _extend_product_history)
    return table.read().drop("last_seen")


def _merge_latest_products(stored: DataFrame, offered: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("is_offered", lit(False)).unionByName(
        offered.withColumn("is_offered", lit(True))
    )
    latest_record = last_by(
        struct(*PRODUCT_ATTRIBUTES, "last_load_date"), ["last_load_date", "is_offered"]
    )
    return (
        combined_df.groupBy("product_id")
        .agg(
            latest_record.alias("newest"),
            F.min("first_load_date").alias("first_load_date"),
        )
        .select("product_id", "newest.*", "first_load_date")
    )


def _extend_product_history(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Append new listings to each product's open version, collapsing consecutive unchanged rows.

    Each product has at most one row per snapshot here, so window partitions stay small.
    """
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("valid_from")
    is_stored = col("version_number").isNotNull()
    high_watermark = F.max(when(is_stored, col("last_seen"))).over(product_window)
    attributes = struct(*PRODUCT_ATTRIBUTES)
    has_changed = ~attributes.eqNullSafe(lag(attributes).over(ordered_window))
    return (
        stored.filter(col("valid_to").isNull())
        .unionByName(listings, allowMissingColumns=True)
        .withColumn("is_stale", ~is_stored & (col("valid_from") <= high_watermark))
        .filter(~col("is_stale").eqNullSafe(True))
        .withColumn("increment", coalesce("version_number", has_changed.cast("int")))
        .withColumn("version_number", F.sum("increment").over(ordered_window))
        .groupBy("product_id", "version_number", *PRODUCT_ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", lead("valid_from").over(ordered_window))
    )
