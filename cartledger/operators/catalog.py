"""Resolve product attributes across catalog snapshots and conflicting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartledger.functions.picking import first_by, date_desc_key, nulls_last
from cartledger.operators.curation import valid_catalog_rows
from cartledger.operators.joins import lookup


def valid_listings(raw_catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that have both a product id and a valid price."""
    return valid_catalog_rows(raw_catalog).filter(col("product_id").isNotNull())


def listing_sort_keys() -> list[Column]:
    """Return keys that rank a product's rows in a batch: highest price, then name and category."""
    return [-col("price"), nulls_last("product_name"), nulls_last("category")]


def current_categories(raw_catalog: DataFrame) -> DataFrame:
    """Return each product's ``category`` from its latest valid listing; ties take the minimum."""
    category = first_by(
        "category", [date_desc_key("load_date"), nulls_last("category")]
    )
    return (
        valid_listings(raw_catalog)
        .groupBy("product_id")
        .agg(category.alias("category"))
    )


def with_current_category(df: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Add the product's current ``category``; null if it has none or is unknown."""
    return lookup(df, current_categories(raw_catalog), "product_id", "left")


def current_names(raw_catalog: DataFrame) -> DataFrame:
    """Return each product's latest non-null ``product_name``; ties take the minimum."""
    name = first_by("product_name", [date_desc_key("load_date"), "product_name"])
    return (
        raw_catalog.dropna(subset=["product_id", "product_name"])
        .groupBy("product_id")
        .agg(name.alias("product_name"))
    )
