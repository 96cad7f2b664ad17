"""Document DataFrame helpers that handle nulls, duplicate IDs and arbitrary extra columns."""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    translate,
    xxhash64,
)

DOC_KEY = "struct<id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_columns)


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ID."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(0))
    text_hash = xxhash64(text_or_empty(), isnull("doc_id"))
    return struct(non_null_id.alias("id"), text_hash.alias("text_hash")).alias(
        "doc_key"
    )


def wrap_rows(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, avoiding a Python worker."""
    structs = (struct(*map(lit, row)) for row in rows)
    return spark.range(0, 1, 1, 1).select(inline(array(*structs))).toDF(*column_names)
