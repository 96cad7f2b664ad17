"""Fail-fast readers for exports, each a single file or a directory of part files.

Exports are validated like landed files and lines, but the first error fails the entire read.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    left,
    lit,
    raise_error,
    trim,
)

from cartledger.sources.csv_text import split_csv_files
from cartledger.sources.feeds import (
    CATALOG_FEED,
    HIDDEN_FILE_REASON,
    TRANSACTIONS_FEED,
    Feed,
)
from cartledger.sources.json_text import parse_json_lines
from cartledger.sources.landing import LandingFolder


def read_transaction_export(
    spark: SparkSession, path: str, load_date: date, lines: bool = False
) -> DataFrame:
    """Read raw transactions from JSON arrays (one per file), or JSON Lines if ``lines`` is set.

    JSON Lines files are splittable across tasks, so they can be any size.
    """
    export = LandingFolder(spark, path, load_date)
    if not lines:
        return _read_export_files(TRANSACTIONS_FEED, export)
    text = coalesce("line_text", _raise_file_error(lit(HIDDEN_FILE_REASON)))
    non_blank_lines = export.read_lines().filter(trim(text) != "")
    error_message = concat(lit("not one JSON object: "), left("line_text", lit(200)))
    records = parse_json_lines(
        non_blank_lines, TRANSACTIONS_FEED.field_names
    ).withColumn("record", coalesce("record", _raise_file_error(error_message)))
    return TRANSACTIONS_FEED.typed_rows(records.select("record.*", "load_date"))


def read_catalog_export(
    spark: SparkSession, path: str, load_date: date, separator: str = ","
) -> DataFrame:
    """Read raw catalog rows from delimited files, each with its own header."""
    feed = replace(
        CATALOG_FEED, split_files=partial(split_csv_files, separator=separator)
    )
    return _read_export_files(feed, LandingFolder(spark, path, load_date))


def _read_export_files(feed: Feed, export: LandingFolder) -> DataFrame:
    records = inline(coalesce("records", _raise_file_error(col("cause"))))
    return feed.typed_rows(
        feed.inspect_files(export.read()).select(records, "load_date")
    )


def _raise_file_error(cause: Column) -> Column:
    return raise_error(concat_ws(": ", "file_path", cause))
