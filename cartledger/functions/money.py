"""Exact monetary arithmetic. Sums stay decimal; only final results are cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def amount() -> Column:
    """Return quantity times the price paid, or null if either is null."""
    return col("quantity") * col("price")


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def revenue() -> Column:
    """Sum transaction amounts, including returns and negative prices."""
    return total(amount())


def as_double(name: str) -> Column:
    """Cast the column ``name`` to double, preserving its name."""
    return col(name).cast("double").alias(name)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_below(value: Column, tolerance: float) -> Column:
    """Zero out values with a magnitude below ``tolerance`` to suppress floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
