"""Scheduled loads that fail when the delivery for a due date is missing.

Without this check, a day with no input files would print stale reports as if they were current.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from cartledger.operators.batches import filter_by_load_dates
from cartledger.plans.curate import curate_batches
from cartledger.plans.ingest import store_files
from cartledger.plans.load import build_stored_reports
from cartledger.reports.headline import HeadlineReports
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED
from cartledger.sources.landing import LandingFolder
from cartledger.sources.tables import new_load_id
from cartledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEEDS = (TRANSACTIONS_FEED, CATALOG_FEED)
DUE_LOAD_SCHEMA = pa.schema(
    {"feed": pa.string(), "load_date": pa.date32(), "files": pa.int64()}
)


class MissingDeliveryError(FileNotFoundError):
    """Raised when one or more feeds have no files for a due date."""

    def __init__(self, missing: Sequence[tuple[str, date]]):
        details = ", ".join(f"{feed} on {day}" for feed, day in missing)
        super().__init__(f"No delivery has come for {details}.")


@dataclass(frozen=True)
class DueLoadResults:
    """Results of the scheduled loads. ``files`` maps (feed name, load date) to a file count."""

    warehouse: Warehouse
    files: Mapping[tuple[str, date], int]

    def missing(self) -> list[tuple[str, date]]:
        """Return the (feed name, load date) pairs that received no files."""
        return [
            load_key for load_key, file_count in self.files.items() if not file_count
        ]

    def summary(self) -> DataFrame:
        """Return each load's status, file count, and current rejected file and raw row counts."""
        rows = [
            dict(zip(DUE_LOAD_SCHEMA.names, (*load_key, n)))
            for load_key, n in self.files.items()
        ]
        due_loads = self.warehouse.spark.createDataFrame(
            pa.Table.from_pylist(rows, DUE_LOAD_SCHEMA)
        )
        load_dates = {day for _, day in self.files}
        join_keys = ["feed", "load_date"]
        transactions, catalog = (
            self.warehouse.raw_table_of(feed)
            .read_batches(load_dates)
            .select(lit(feed.name).alias("feed"), "load_date")
            for feed in FEEDS
        )
        tables_by_metric = {
            "refused_files": self.warehouse.refused_files.read_batches(load_dates),
            "raw_rows": transactions.union(catalog),
        }
        for name, table in tables_by_metric.items():
            due_loads = due_loads.join(
                table.groupBy(*join_keys).agg(count("*").alias(name)), join_keys, "left"
            )
        status = (
            when(col("files") > 0, "delivered").otherwise("missing").alias("status")
        )
        return due_loads.select(*join_keys, status, "files", *tables_by_metric).fillna(
            0
        )

    def reports(self, report_date: date | None = None) -> HeadlineReports:
        """Curate dates that have both feeds, then build reports or raise if any load is missing."""
        missing = self.missing()
        curate_batches(
            self.warehouse, {day for _, day in self.files} - {day for _, day in missing}
        )
        if missing:
            raise MissingDeliveryError(missing)
        return build_stored_reports(self.warehouse, report_date)


def load_due_feeds(
    warehouse: Warehouse,
    transactions: LandingFolder,
    catalog: LandingFolder,
    due_dates: Collection[date],
    load_id: str | None = None,
) -> DueLoadResults:
    """Load each feed's files for ``due_dates`` into its raw table.

    A load with no files is logged as failed, writes nothing and does not block other loads. Files
    for other dates are ignored. Retries with the same ``load_id`` are idempotent.
    """
    load_id = load_id or new_load_id()
    counts = dict.fromkeys(product((feed.name for feed in FEEDS), sorted(due_dates)), 0)
    for feed, landing in zip(FEEDS, (transactions, catalog), strict=True):
        try:
            files = filter_by_load_dates(landing.read(), due_dates)
        except FileNotFoundError as error:
            log.error("%s", error)
            continue
        counts |= {
            (feed.name, day): n
            for day, n in files.groupBy("load_date").count().collect()
        }
        store_files(warehouse, feed, files, load_id)
    results = DueLoadResults(warehouse, counts)
    if results.missing():
        log.error("%s", MissingDeliveryError(results.missing()))
    return results
