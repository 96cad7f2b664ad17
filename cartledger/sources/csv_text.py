"""Parse incoming CSV files, resolving columns by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)


def split_csv_files(
    files: DataFrame, fields: Sequence[str], separator: str = ","
) -> DataFrame:
    """Parse each ``file_text`` into ``records``, reporting any parse error in ``flaw``.

    Each file is parsed separately because Spark's CSV reader applies one header to all files and
    silently accepts unclosed quotes.
    """
    # RFC 4180, also allowing LF line endings. Possessive quantifiers keep matching linear-time.
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!")(?:[^{sep_pattern}\r\n]++|\r(?!\n))*+)'
    record_pattern = f"{field_pattern}(?:{sep_pattern}{field_pattern})*+"
    file_pattern = rf"\A{record_pattern}(?:\r?\n{record_pattern})*+\z"

    def split_line(line: Column) -> Column:
        return regexp_extract_all(
            concat(line, lit(separator)), lit(rf"\G({field_pattern}){sep_pattern}")
        )

    text = col("file_text")
    header = col("header")
    body = col("body")
    lines = regexp_extract_all(text, lit(rf"\G({record_pattern})(?:\r?\n|\z)"))
    parsed_df = files.withColumn(
        "lines", transform(array_remove(lines, ""), split_line)
    ).withColumns(
        {
            "header": transform(get("lines", 0), _unquote_cell),
            "body": F.slice("lines", 2, size("lines")),
        }
    )

    def build_record(line: Column) -> Column:
        positions = {
            name: array_position(header, name).cast("int") - 1 for name in fields
        }
        return struct(
            *(
                _unquote_cell(get(line, index)).alias(col_name)
                for col_name, index in positions.items()
            )
        )

    missing_columns = array_except(lit(list(fields)), header)
    parse_error = (
        when(~text.rlike(file_pattern), "unclosed or misplaced quote")
        .when(header.isNull(), "no header")
        .when(
            size(missing_columns) > 0,
            concat(lit("no column "), array_join(missing_columns, ", ")),
        )
        .when(
            exists(body, lambda line: size(line) != size(header)), "wrong field count"
        )
    )
    return parsed_df.select(
        *files.columns,
        transform(body, build_record).alias("records"),
        parse_error.alias("flaw"),
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = cell.substr(lit(2), length(cell) - 2)
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(cell)
    )
