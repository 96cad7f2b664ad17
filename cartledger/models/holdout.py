"""Time-based train/test split."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cartledger.operators.batches import collect_load_dates

HOLDOUT_DAYS = 28


def data_end_date(transactions: DataFrame) -> date:
    """Return the date up to which data is complete: the latest load date, or today if empty."""
    return max(collect_load_dates(transactions), default=date.today())


def holdout_cutoff(transactions: DataFrame) -> date:
    """Return the start of the last ``HOLDOUT_DAYS`` days, which are excluded from training."""
    return data_end_date(transactions) - timedelta(days=HOLDOUT_DAYS)
