"""Date and time arithmetic on timezone-naive event times.

Values are never cast to a timezone-aware type, so results are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, trunc


def date_literal(day: date) -> Column:
    """Return a date literal. A ``datetime`` is truncated without time zone conversion."""
    return expr(_date_literal(day))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Test whether a date column is in ``dates``. Supports partition pruning and page skipping."""
    date_literals = ", ".join(map(_date_literal, dates))
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)


def sale_date() -> Column:
    """Return the sale date, which may be much earlier than the load date."""
    return col("event_time").cast("date")


def sale_month() -> Column:
    """Return the sale date truncated to the first day of the month."""
    return trunc(sale_date(), "month")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket containing ``timestamp``."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(elapsed.cast("long") / bucket_seconds)


def _date_literal(day: date) -> str:
    return f"DATE '{date.isoformat(day)}'"
