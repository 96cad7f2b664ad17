"""Transaction and catalog feed definitions, with validation and type conversion."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from cartledger.functions.parsing import (
    parse_listed_price,
    parse_price,
    parse_quantity,
    parse_time,
)
from cartledger.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA
from cartledger.sources.csv_text import split_csv_files
from cartledger.sources.json_text import parse_json_lines, split_json_files

ACCEPTED = "accepted"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
BLANK = "blank"
HIDDEN_FILE_REASON = "its name starts with an underscore or a dot"


@dataclass(frozen=True)
class Field:
    """A feed field. Without a ``parse`` function, it is stored unchanged as a string."""

    name: str
    parse: Callable[[Column], Column] | None = None
    stored_as: str | None = None

    def is_bad(self, raw_value: Column) -> Column:
        """Return true if the value is non-null but cannot be parsed."""
        return raw_value.isNotNull() & self.parse(raw_value).isNull()

    def typed(self) -> Column:
        """Return the typed output column. An unparseable value fails the job."""
        value = raw_value = col(self.name)
        if self.parse:
            parse_error = raise_error(concat(lit(f"bad {self.name}: "), raw_value))
            value = when(
                raw_value.isNotNull(), coalesce(self.parse(raw_value), parse_error)
            )
        return value.alias(self.stored_as or self.name)


@dataclass(frozen=True)
class Feed:
    """An input feed and the schema of its raw table."""

    name: str
    schema: StructType
    fields: tuple[Field, ...]
    split_files: Callable[[DataFrame, Sequence[str]], DataFrame]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    def first_defect(self, record: Column) -> Column:
        """Return ``bad_<field>`` for the record's first unparseable field, or null if all parse."""
        return coalesce(
            *(
                when(field.is_bad(record[field.name]), f"bad_{field.name}")
                for field in self.fields
                if field.parse
            )
        )

    def inspect_files(self, files: DataFrame) -> DataFrame:
        """Replace ``file_text`` with its parsed ``records`` and a file-level validation result.

        ``status`` is ``accepted``, ``malformed`` or ``bad_value``, and ``cause`` is the rejection
        reason. ``records`` and the ``bad_records`` count are null for a malformed file. Each file
        is validated within a single row, so no shuffle is needed. A null ``file_text`` marks a
        hidden file, which Spark skips because of its name.
        """
        is_readable = col("flaw").isNull()
        field_errors = F.filter(transform("records", self.first_defect), isnotnull)
        file_error = when(isnull("file_text"), HIDDEN_FILE_REASON).otherwise(
            col("flaw")
        )
        parsed_df = self.split_files(files, self.field_names)
        validated_df = parsed_df.withColumns(
            {"defects": field_errors, "flaw": file_error}
        )
        status = (
            when(~is_readable, MALFORMED)
            .when(size("defects") > 0, BAD_VALUE)
            .otherwise(ACCEPTED)
        )
        return validated_df.select(
            *files.drop("file_text").columns,
            status.alias("status"),
            coalesce("flaw", get("defects", 0)).alias("cause"),
            when(is_readable, col("records")).alias("records"),
            when(is_readable, size("defects")).alias("bad_records"),
        )

    def typed_rows(self, records: DataFrame) -> DataFrame:
        """Convert the feed's string fields to the raw table schema, keeping ``load_date``."""
        return records.select(*(field.typed() for field in self.fields), "load_date")

    def accepted_rows(self, validated_files: DataFrame) -> DataFrame:
        """Explode the records of accepted files into typed rows for the raw table."""
        accepted_df = validated_files.filter(col("status") == ACCEPTED)
        return self.typed_rows(accepted_df.select(inline("records"), "load_date"))


TRANSACTIONS_FEED = Feed(
    name="transactions",
    schema=TRANSACTION_SCHEMA,
    fields=(
        Field("transaction_id"),
        Field("customer_id"),
        Field("product_id"),
        Field("quantity", parse_quantity),
        Field("price", parse_price),
        Field("timestamp", parse_time, stored_as="event_time"),
    ),
    split_files=split_json_files,
)

CATALOG_FEED = Feed(
    name="catalog",
    schema=PRODUCT_SCHEMA,
    fields=(
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("price", parse_listed_price),
    ),
    split_files=split_csv_files,
)


def inspect_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line_text`` into a ``record`` and add its validation ``status``.

    The status is ``accepted``, ``blank``, ``malformed`` or ``bad_<field>``.
    """
    record = col("record")
    status = (
        when(trim("line_text") == "", BLANK)
        .when(record.isNull(), MALFORMED)
        .otherwise(coalesce(TRANSACTIONS_FEED.first_defect(record), lit(ACCEPTED)))
    )
    return parse_json_lines(lines, TRANSACTIONS_FEED.field_names).withColumn(
        "status", status
    )
