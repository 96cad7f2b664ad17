"""JSON parsing. Fields are read as strings so one invalid value does not affect the others."""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from cartledger.functions.evaluation import evaluate_once
from cartledger.schemas import build_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
SENTINEL = f"s{secrets.token_hex(16)}"


def split_json_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each ``file_text`` into ``records``, reporting any file-level error in ``flaw``."""
    parsed_df = _with_parsed_json(
        files, "file_text", "records", fields, ArrayType(_record_type(fields))
    )
    is_malformed = col("records").isNull() | exists("records", isnull)
    return parsed_df.withColumn(
        "flaw", when(is_malformed, "not a JSON array of objects")
    )


def parse_json_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each ``line_text`` into a ``record``; null unless it is exactly one JSON object."""
    return _with_parsed_json(lines, "line_text", "record", fields, _record_type(fields))


def _record_type(fields: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys(fields, "string"))


def _with_parsed_json(
    df: DataFrame,
    input_col: str,
    output_col: str,
    fields: Sequence[str],
    value_type: DataType,
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``; null unless the input is exactly one JSON value.

    ``from_json`` converts numbers via double, so they are quoted first to preserve precision. It
    also ignores content after the first value, so the input is wrapped in an array that ends with
    a sentinel. The sentinel and the array's key are random and cannot be forged by a producer, so
    the sentinel is the second of two parsed elements only if the input is exactly one value.
    """
    field_name_pattern = "|".join(fields)
    numeric_field_pattern = (
        rf'("(?:{field_name_pattern})"\s*:\s*)({JSON_NUMBER_PATTERN})'
    )
    quoted_json = regexp_replace(input_col, numeric_field_pattern, '$1"$2"')

    elements = col("envelope")[SENTINEL]
    sentinel_value = {fields[0]: SENTINEL}
    parsed_sentinel = get(elements, 1)
    if isinstance(value_type, ArrayType):
        sentinel_value = [sentinel_value]
        parsed_sentinel = get(parsed_sentinel, 0)
    envelope = from_json(
        concat(
            lit(f'{{"{SENTINEL}":['),
            quoted_json,
            lit(f",{json.dumps(sentinel_value)}]}}"),
        ),
        build_schema(**{SENTINEL: ArrayType(value_type)}, unparsed="string"),
        {"columnNameOfCorruptRecord": "unparsed", **STRICT_JSON_OPTIONS},
    )
    is_single_value = (size(elements) == 2) & (parsed_sentinel[fields[0]] == SENTINEL)
    parsed_value = when(isnull("envelope.unparsed") & is_single_value, get(elements, 0))
    return (
        df.withColumn("envelope", evaluate_once(envelope))
        .withColumn(output_col, parsed_value)
        .drop("envelope")
    )
