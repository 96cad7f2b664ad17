"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartledger.operators.curation import deduplicate_transactions
from cartledger.schemas import MONEY, PRODUCT_SCHEMA, TRANSACTION_SCHEMA, build_schema

DELIVERED_FILE_SCHEMA = build_schema(
    file_id="long", landed_at="timestamp_ntz", file_text="string"
)
DELIVERED_LINE_SCHEMA = build_schema(
    line_id="long", landed_at="timestamp_ntz", line_text="string"
)
JOB_RUN_SCHEMA = build_schema(
    run_id="long", job_name="string", run_time="timestamp_ntz", outcome="string"
)
STOCK_LEVEL_SCHEMA = build_schema(
    product_id="string", stock_date="date", on_hand="integer"
)
PURCHASE_ORDER_SCHEMA = build_schema(
    order_id="long",
    product_id="string",
    quantity="integer",
    unit_cost=MONEY,
    ordered_on="date",
    received_on="date",
)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw transactions, typed but not cleaned."""
    return _read_table(spark, data_dir, "raw_transactions", TRANSACTION_SCHEMA)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions and deduplicate them into fact rows."""
    return deduplicate_transactions(raw_transactions(spark, data_dir))


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw catalog rows, typed but not cleaned."""
    return _read_table(spark, data_dir, "raw_catalog", PRODUCT_SCHEMA)


def transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed transaction JSON files, one row per file."""
    return _dated(
        _read_table(spark, data_dir, "transaction_files", DELIVERED_FILE_SCHEMA)
    )


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed catalog CSV files, one row per file."""
    return _dated(_read_table(spark, data_dir, "catalog_files", DELIVERED_FILE_SCHEMA))


def transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed transaction JSON Lines, one row per line."""
    return _dated(
        _read_table(spark, data_dir, "transaction_lines", DELIVERED_LINE_SCHEMA)
    )


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of manually triggered job runs."""
    return _read_table(spark, data_dir, "job_runs", JOB_RUN_SCHEMA)


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reported end-of-day stock counts for each product."""
    return _read_table(spark, data_dir, "stock_levels", STOCK_LEVEL_SCHEMA)


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all supplier purchase orders. ``received_on`` is null for open orders."""
    return _read_table(spark, data_dir, "purchase_orders", PURCHASE_ORDER_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", col("landed_at").cast("date"))
