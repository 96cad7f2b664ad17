"""Aggregates that select one row per group.

Unlike a ranking window, these use partial aggregation before the shuffle, so skewed groups add no
extra cost. Ordering follows Spark's default: ascending, nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, max_by, min_by, struct, unix_date


def nulls_last(name: str) -> Column:
    """Return a sort key for the column ``name`` that orders nulls last."""
    return struct(isnull(name), col(name))


def date_desc_key(date_column: str) -> Column:
    """Return a sort key for descending date order."""
    return -unix_date(date_column)


def first_by(value: Column | str, order_by: Sequence[Column | str]) -> Column:
    """Return ``value`` from the group's first row when sorted by ``order_by``."""
    return min_by(value, struct(*order_by))


def last_by(value: Column | str, order_by: Sequence[Column | str]) -> Column:
    """Return ``value`` from the group's last row when sorted by ``order_by``."""
    return max_by(value, struct(*order_by))
