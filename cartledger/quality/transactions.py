"""Checks for transactions that exact deduplication misses or that product reports drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cartledger.functions.clock import seconds_interval, time_bucket_index
from cartledger.functions.hashing import hash_columns
from cartledger.functions.money import amount, revenue
from cartledger.operators.joins import lookup
from cartledger.operators.ranking import with_previous_row
from cartledger.schemas import SALE_COLUMNS
from cartledger.session import materialize

VERSIONED_COLUMNS = ("customer_id", "product_id", "quantity", "price", "event_time")


def conflicting_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Find transaction ids that arrived with conflicting values, and list the differing fields.

    Conflicts are rare, so a first pass over row hashes selects the ids to compare in full.
    """

    def name_if_differing(col_name: str) -> Column:
        partly_null = count(col_name).between(1, count("*") - 1)
        return when(partly_null | (F.min(col_name) != F.max(col_name)), col_name)

    rows_with_id = raw_transactions.filter(col("transaction_id").isNotNull())
    return (
        _filter_conflicting_rows(rows_with_id, ["transaction_id"], VERSIONED_COLUMNS)
        .groupBy("transaction_id")
        .agg(
            count_distinct(struct(*VERSIONED_COLUMNS)).alias("versions"),
            count_distinct("load_date").alias("batches"),
            concat_ws(",", *map(name_if_differing, VERSIONED_COLUMNS)).alias(
                "differing_fields"
            ),
            F.min(amount()).cast("double").alias("min_amount"),
            F.max(amount()).cast("double").alias("max_amount"),
        )
        .filter(col("versions") > 1)
    )


def suspected_double_charges(
    raw_transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find sales that duplicate the previous one under a new id, at most ``within_seconds`` later.

    Matching sales are compared within time buckets. A sale near the end of its bucket is also
    copied to the next as a possible predecessor. Only the few buckets with multiple ids are sorted.
    """
    event_time = col("event_time")
    bucket_seconds = 30 * max(within_seconds, 1)
    event_bucket = time_bucket_index(event_time, bucket_seconds)
    last_bucket = time_bucket_index(
        event_time + seconds_interval(within_seconds), bucket_seconds
    )
    match_keys = ["customer_id", "product_id", "quantity", "price", "slot"]
    charges = (
        raw_transactions.select(*SALE_COLUMNS)
        .dropna()
        .filter((col("quantity") > 0) & (col("price") > 0))
        .withColumn("slot", explode(sequence(event_bucket, last_bucket)))
    )
    candidates = materialize(
        _filter_conflicting_rows(charges, match_keys, ["transaction_id"]), "suspects"
    )
    return (
        with_previous_row(candidates, ["event_time", "transaction_id"], per=match_keys)
        .filter(col("slot") == event_bucket)
        .select(
            *SALE_COLUMNS,
            col("previous.transaction_id").alias("previous_id"),
            col("previous.event_time").alias("previous_time"),
        )
        .filter(col("previous_id") != col("transaction_id"))
        .filter(event_time - col("previous_time") <= seconds_interval(within_seconds))
    )


def orphan_sales(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Find sales whose product is missing from their batch's product master, with the reason."""
    join_keys = ["load_date", "product_id"]
    sales = facts.groupBy(*join_keys).agg(
        count("*").alias("fact_rows"), revenue().cast("double").alias("revenue")
    )
    listings = raw_catalog.groupBy(*join_keys).agg(
        count_if(col("price") >= 0).alias("valid_rows")
    )
    orphans = sales.join(listings, join_keys, "left").filter(
        zeroifnull("valid_rows") == 0
    )
    for flag, key in {"ever_listed": "product_id", "has_catalog": "load_date"}.items():
        catalog_keys = raw_catalog.select(key, lit(True).alias(flag)).distinct()
        orphans = lookup(orphans, catalog_keys, key, "left")
    reason = (
        when(isnull("product_id"), "no_product_id")
        .when(isnull("ever_listed"), "never_listed")
        .when(isnull("has_catalog"), "no_catalog")
        .when(isnull("valid_rows"), "not_in_batch")
        .otherwise("price_dropped")
    )
    return orphans.select(*join_keys, reason.alias("reason"), "fact_rows", "revenue")


def _filter_conflicting_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of each ``keys`` group whose hashes of ``columns`` differ."""
    keyed_rows = df.withColumn("group", hash_columns(keys))
    value_hash = hash_columns(columns)
    groups = keyed_rows.groupBy("group").agg(
        (F.min(value_hash) < F.max(value_hash)).alias("varies")
    )
    return (
        lookup(keyed_rows, groups.filter("varies"), "group", "semi")
        .drop("group")
        .distinct()
    )
