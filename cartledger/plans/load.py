"""End-to-end pipelines that ingest delivered files, curate them and build the reports."""

from datetime import date

from cartledger.plans.curate import curate_batches
from cartledger.plans.ingest import ingest_exports, store_files
from cartledger.reports.headline import HeadlineReports, headline_reports
from cartledger.session import run_concurrently
from cartledger.sources.exports import read_catalog_export, read_transaction_export
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED
from cartledger.sources.landing import LandingFolder
from cartledger.sources.tables import PublishMode, new_load_id
from cartledger.sources.warehouse import Warehouse


def load_deliveries(
    warehouse: Warehouse,
    transactions: LandingFolder,
    catalog: LandingFolder,
    report_date: date | None = None,
    load_id: str | None = None,
) -> HeadlineReports:
    """Load the valid files from both landing folders and curate the batches that received rows.

    Nothing is written unless both folders exist. Retrying a failed run with the same ``load_id``
    produces the same state as a single successful run.
    """
    load_id = load_id or new_load_id()
    files = {
        TRANSACTIONS_FEED.name: transactions.read(),
        CATALOG_FEED.name: catalog.read(),
    }
    transactions_result, catalog_result = run_concurrently(
        warehouse.spark,
        lambda feed: store_files(warehouse, feed, files[feed.name], load_id),
        [TRANSACTIONS_FEED, CATALOG_FEED],
    )
    curate_batches(
        warehouse, transactions_result.load_dates | catalog_result.load_dates
    )
    return build_stored_reports(warehouse, report_date)


def load_exports(
    warehouse: Warehouse,
    transactions_path: str,
    catalog_path: str,
    load_date: date,
    mode: PublishMode = "replace",
    report_date: date | None = None,
    json_lines: bool = False,
    load_id: str | None = None,
) -> HeadlineReports:
    """Load one JSON export and one CSV export as the batch ``load_date``, and curate it.

    An error in either export fails the run before anything is written. A run that fails for any
    other reason can be retried with the same ``load_id``.
    """
    spark = warehouse.spark
    transactions = read_transaction_export(
        spark, transactions_path, load_date, json_lines
    )
    catalog = read_catalog_export(spark, catalog_path, load_date)
    ingest_exports(warehouse, transactions, catalog, load_id)
    curate_batches(warehouse, [load_date], mode)
    return build_stored_reports(warehouse, report_date)


def build_stored_reports(
    warehouse: Warehouse, report_date: date | None = None
) -> HeadlineReports:
    """Build reports from the curated tables, for one batch or their full history."""
    tables = warehouse.product_master, warehouse.facts
    if report_date:
        return headline_reports(
            *(table.read_batches([report_date]) for table in tables)
        )
    return headline_reports(*(table.read() for table in tables))
