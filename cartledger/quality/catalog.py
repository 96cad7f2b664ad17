"""Detect changes between catalog snapshots, fill missing values and find duplicate listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    when,
)

from cartledger.functions.text import normalize_text
from cartledger.operators.batches import with_adjacent_dates
from cartledger.operators.catalog import current_names, valid_listings
from cartledger.operators.curation import deduplicate_listings
from cartledger.operators.joins import lookup, salted_join
from cartledger.operators.similarity import similar_texts
from cartledger.session import materialize


def catalog_changes(raw_catalog: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each snapshot since the previous one."""
    is_new = col("is_new")
    price = col("price")
    snapshot_date = col("load_date")
    # Each row is the new side of its own snapshot's diff and the old side of the next one.
    diff_rows = (
        with_adjacent_dates(valid_listings(raw_catalog), raw_catalog)
        .withColumn("is_new", explode(lit([True, False])))
        .withColumns(
            {
                "load_date": when(is_new, snapshot_date).otherwise(col("next_date")),
                "previous_date": when(is_new, col("previous_date")).otherwise(
                    snapshot_date
                ),
            }
        )
        .dropna(subset=["load_date", "previous_date"])
    )
    diff_keys = ["load_date", "product_id", "previous_date"]
    in_old, in_new = col("in_old"), col("in_new")
    change_kind = (
        when(isnull("old_price"), "added")
        .when(isnull("new_price"), "removed")
        .otherwise("changed")
    )
    return (
        diff_rows.groupBy(*diff_keys, "product_name", "category", "price")
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
        .groupBy(*diff_keys)
        .agg(
            bool_or(in_old != in_new).alias("differs"),
            F.max(when(in_old, price)).alias("old_price"),
            F.max(when(in_new, price)).alias("new_price"),
        )
        .filter("differs")
        .select(*diff_keys, change_kind.alias("change_kind"), "old_price", "new_price")
    )


def fill_catalog_gaps(raw_catalog: DataFrame) -> DataFrame:
    """Forward-fill null names and categories in the master's rows with the last known value."""
    history_window = Window.partitionBy("product_id").orderBy("load_date")
    last_known = (
        raw_catalog.filter(col("product_id").isNotNull())
        .groupBy("product_id", "load_date")
        .agg(
            F.min("product_name").alias("product_name"),
            F.min("category").alias("category"),
        )
        .select(
            "product_id",
            "load_date",
            last("product_name", ignorenulls=True)
            .over(history_window)
            .alias("known_name"),
            last("category", ignorenulls=True)
            .over(history_window)
            .alias("known_category"),
        )
    )
    listings = deduplicate_listings(raw_catalog)
    return lookup(listings, last_known, ["product_id", "load_date"], "left").select(
        "product_id",
        coalesce("product_name", "known_name").alias("product_name"),
        coalesce("category", "known_category").alias("category"),
        "price",
        "load_date",
        (isnull("product_name") & isnotnull("known_name")).alias("name_filled"),
        (isnull("category") & isnotnull("known_category")).alias("category_filled"),
    )


def duplicate_listings(raw_catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find product pairs whose names are within ``max_edits`` edits, ignoring case and spacing.

    Each distinct name is compared once, regardless of how many products share it.
    """
    products = current_names(raw_catalog).select(
        "product_id", normalize_text("product_name").alias("text")
    )
    products = materialize(products.filter(col("text") != ""), "product-names")

    name_counts = products.groupBy("text").count()
    exact_matches = name_counts.filter(col("count") > 1).select("text", "text", lit(0))
    name_pairs = similar_texts(name_counts.select("text"), max_edits).union(
        exact_matches
    )

    product_id = col("product_id")
    other_id = col("other_id")
    pairs = salted_join(name_pairs, products, "text")
    pairs = salted_join(pairs, products.toDF("other_id", "other"), "other")
    return pairs.filter((col("distance") > 0) | (product_id < other_id)).select(
        least(product_id, other_id).alias("product_a"),
        greatest(product_id, other_id).alias("product_b"),
        "distance",
    )
