"""Schemas for the warehouse's two entities: transactions and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

# Use decimals so that prices and their sums are exact to the cent.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(
    base: StructType | None = None, /, **column_types: DataType | str
) -> StructType:
    """Build a schema from the fields of ``base``, followed by the given nullable columns."""
    schema = StructType(list(base or ()))
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


TRANSACTION_SCHEMA = build_schema(
    transaction_id="string",
    customer_id="string",
    product_id="string",
    quantity="integer",
    price=MONEY,
    event_time="timestamp_ntz",
    load_date="date",
)

PRODUCT_SCHEMA = build_schema(
    product_id="string",
    product_name="string",
    category="string",
    price=MONEY,
    load_date="date",
)

# Deduplication key that identifies a sale across batches.
SALE_COLUMNS = tuple(name for name in TRANSACTION_SCHEMA.names if name != "load_date")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` by name.

    Extra columns are dropped and missing columns are filled with nulls.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        value = col(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))
