"""Transaction tables that deduplicate corrections and redeliveries across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cartledger.schemas import SALE_COLUMNS, TRANSACTION_SCHEMA, build_schema
from cartledger.sources.warehouse import Warehouse

TRANSACTION_VERSION_SCHEMA = build_schema(TRANSACTION_SCHEMA, first_load_date="date")

# For duplicate IDs, keep the row that sorts highest on these columns. Nulls sort lowest.
VERSION_PRECEDENCE = (
    "load_date",
    "event_time",
    "quantity",
    "price",
    "customer_id",
    "product_id",
)


def upsert_transaction_versions(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> DataFrame:
    """Upsert the latest row per transaction ID into ``transaction_versions`` and return the table.

    Batches may arrive in any order. Rows with a null ID are dropped.
    """
    transactions_with_id = raw_transactions.filter(col("transaction_id").isNotNull())
    table = warehouse.keyed_table(
        "transaction_versions", TRANSACTION_VERSION_SCHEMA, key=["transaction_id"]
    )
    table.merge(
        transactions_with_id.withColumn("first_load_date", col("load_date")),
        lambda stored, incoming: _get_latest_versions(stored.unionByName(incoming)),
    )
    return table.read()


def merge_first_deliveries(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> DataFrame:
    """Insert new sales into ``first_deliveries`` and return the table.

    The table is insert-only, so batches must be merged oldest first for ``load_date`` to reflect
    the first delivery.
    """
    sales = raw_transactions.groupBy(*SALE_COLUMNS).agg(
        F.min("load_date").alias("load_date")
    )
    table = warehouse.keyed_table(
        "first_deliveries", TRANSACTION_SCHEMA, key=SALE_COLUMNS
    )
    table.insert_missing(sales)
    return table.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.max(struct(*VERSION_PRECEDENCE)).alias("latest"),
            F.min("first_load_date").alias("first_load_date"),
        )
        .select("transaction_id", "latest.*", "first_load_date")
    )
