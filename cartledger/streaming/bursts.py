"""Alerts for customers with repeated checkouts within a 30-minute sliding window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from cartledger.functions.clock import is_in_dates, sale_date
from cartledger.operators.batches import collect_distinct_dates
from cartledger.operators.curation import is_purchase
from cartledger.schemas import build_schema
from cartledger.session import cached
from cartledger.sources.keyed_table import make_sum_resolver
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.runner import StreamRunConfig

# 30-minute windows that slide every 10 minutes.
SLIDE_SECONDS = 600
WINDOW_SECONDS = 1800

CHECKOUT_SCHEMA = build_schema(
    customer_id="string", day="date", event_time="timestamp_ntz"
)
ALERT_SCHEMA = build_schema(
    customer_id="string", period_start="timestamp_ntz", checkouts="long"
)
WINDOW_COUNT_SCHEMA = build_schema(ALERT_SCHEMA, day="date")
WINDOW_KEY = ("customer_id", "day", "period_start")


class PurchaseBursts:
    """Maintains one alert per customer and window with at least ``min_checkouts`` checkouts.

    Incoming checkouts are deduplicated against stored ones, however late they arrive. Only new
    ones increment the window counts, so a hot customer key costs no more than many low-volume keys.
    """

    def __init__(self, warehouse: Warehouse, min_checkouts: int = 3):
        self._min_checkouts = min_checkouts
        self._checkouts = warehouse.keyed_table(
            "seen_checkouts", CHECKOUT_SCHEMA, CHECKOUT_SCHEMA.names, sort_by="day"
        )
        self._counts = warehouse.keyed_table(
            "period_counts", WINDOW_COUNT_SCHEMA, WINDOW_KEY, sort_by="day"
        )
        self._alerts = warehouse.keyed_table(
            "burst_alerts", ALERT_SCHEMA, key=["customer_id", "period_start"]
        )

    def watch(
        self, transactions: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        """Start a query that upserts alerts from a stream of raw transactions."""
        purchases = transactions.filter(is_purchase()).select(
            "customer_id", "event_time"
        )
        return run_config.start(purchases, self.update)

    def read(self) -> DataFrame:
        """Return the alerts with their latest checkout counts."""
        return self._alerts.read()

    def update(self, purchases: DataFrame, load_id: str) -> None:
        """Update counts and alerts idempotently from one micro-batch.

        Checkouts are written last. A retry before that write finds the same new checkouts, and the
        other two tables skip load IDs they have already merged. A retry after it finds none.
        """
        checkouts = purchases.select(
            "customer_id", sale_date().alias("day"), "event_time"
        ).distinct()
        days = collect_distinct_dates(checkouts, "day")
        day_filter = is_in_dates(
            "day", {*days, *(day - timedelta(1) for day in days if day > date.min)}
        )
        window_start = window(
            "event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        ).start
        with cached(self._checkouts.missing(checkouts, day_filter)) as new_checkouts:
            count_deltas = (
                new_checkouts.select("customer_id", window_start.alias("period_start"))
                .withColumn("day", col("period_start").cast("date"))
                .groupBy(*WINDOW_KEY)
                .agg(count("*").alias("checkouts"))
            )
            self._counts.merge(
                count_deltas, make_sum_resolver(*WINDOW_KEY), load_id, day_filter
            )
            # Counts only increase, so it is safe to apply the threshold before deduplication.
            alert_filter = day_filter & (col("checkouts") >= self._min_checkouts)
            self._alerts.upsert(
                self._counts.read(matching=count_deltas, among=alert_filter), load_id
            )
            self._checkouts.insert_missing(new_checkouts, day_filter)
