"""Strict parsing of feed text into typed values. Malformed input yields null.

A plain cast is too lenient for a ledger: it accepts padding, exponents and dates without a time.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from cartledger.schemas import MONEY

# Value formats shared by all feeds.
INTEGER_FORMAT = r"\A-?[0-9]+\z"
DECIMAL_FORMAT = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
TIME_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Placeholders that the catalog sends instead of a price, mapped to their replacement values.
PRICE_PLACEHOLDERS = {"invalid_price": "0"}


def parse_quantity(text: Column) -> Column:
    """Parse a quantity as a 32-bit integer."""
    return when(text.rlike(INTEGER_FORMAT), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal and round it to cents, with ties rounded away from zero."""
    return when(text.rlike(DECIMAL_FORMAT), text.try_cast(MONEY))


def parse_listed_price(
    text: Column, markers: Mapping[str, str] = PRICE_PLACEHOLDERS
) -> Column:
    """Parse a price, replacing the placeholders in ``markers`` with their mapped values."""
    price = parse_price(text)
    for placeholder, value in markers.items():
        price = when(text == placeholder, lit(value).cast(MONEY)).otherwise(price)
    return price


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` string as a timezone-naive timestamp."""
    return when(text.rlike(TIME_FORMAT), text.try_cast("timestamp_ntz"))
