"""Command-line interface with one subcommand per scheduled or manually run job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cartledger.jobs import ANALYSES, MERGES, run_job
from cartledger.plans.backfill import backfill
from cartledger.plans.curate import curate_batches, compute_warehouse_totals
from cartledger.plans.due import load_due_feeds
from cartledger.plans.export import DatabaseTable, DatabaseWarehouse, import_history
from cartledger.plans.ingest import ingest_files, ingest_lines
from cartledger.plans.load import load_deliveries, load_exports, build_stored_reports
from cartledger.quality.deliveries import validate_files
from cartledger.reports.stock import fifo_gross_margin, stock_reconciliation
from cartledger.session import build_session
from cartledger.sources.database import SETTINGS_PREFIX, Database
from cartledger.sources.dataset import purchase_orders, stock_levels, transaction_lines
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED
from cartledger.sources.landing import LandingFolder
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.follow import stream_raw_tables
from cartledger.streaming.ingest import ingest_on_arrival
from cartledger.streaming.runner import StreamRunConfig
from cartledger.streaming.views import (
    AverageOrderValue,
    CategoryRevenue,
    DailyTopProducts,
)

FEEDS = {feed.name: feed for feed in (TRANSACTIONS_FEED, CATALOG_FEED)}
FEEDS_BY_TABLE = {
    "raw_transactions": TRANSACTIONS_FEED,
    "raw_catalog": CATALOG_FEED,
    "facts": TRANSACTIONS_FEED,
    "product_master": CATALOG_FEED,
}
VIEWS = {
    "average_order_value": AverageOrderValue,
    "revenue_by_category": CategoryRevenue,
    "daily_top_products": DailyTopProducts,
}

DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
ARGUMENTS = {
    "feed": {"choices": FEEDS},
    "folder": {"help": "the landing folder"},
    "transactions": {"help": "where the JSON transactions lie"},
    "catalog": {"help": "where the CSV catalog lies"},
    "load_date": {**DATE_ARGUMENT, "help": "the batch"},
    "load_dates": {**DATE_ARGUMENT, "nargs": "+", "help": "the batches"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "merge": {"choices": MERGES, "metavar": "merge", "help": "one of: %(choices)s"},
    "table": {"choices": FEEDS_BY_TABLE},
    "database_table": {"help": "the table in the SQL database"},
    "data_dir": {"help": "the folder that holds the input tables as <name>.parquet"},
    "checkpoint": {
        "help": "the shared folder in which the stream records its progress"
    },
    "--load-date": {
        **DATE_ARGUMENT,
        "help": "the batch of all files; by default that of their folder",
    },
    "--load-id": {
        "help": "a name for this load; a retry under the same one stores nothing twice"
    },
    "--mode": {
        "choices": ["replace", "append"],
        "default": "replace",
        "help": "what a rerun does",
    },
    "--dates-per-step": {
        "type": int,
        "default": 1,
        "help": "raise it if batches are small",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the export has one JSON object per line",
    },
    "--report-date": {**DATE_ARGUMENT, "help": "report on this batch alone"},
    "--batches": {
        **DATE_ARGUMENT,
        "nargs": "+",
        "default": (),
        "help": "read only these batches",
    },
    "--as-of": {
        **DATE_ARGUMENT,
        "help": "the first day to predict; by default the newest load date",
    },
    "--poll-seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "--views": {
        "choices": VIEWS,
        "nargs": "+",
        "default": (),
        "help": "the same ones in each run",
    },
    "--to": {"help": "the table in the SQL database; by default one of the same name"},
    "--tables": {
        "nargs": 4,
        "default": (),
        "metavar": tuple(map(str.upper, FEEDS_BY_TABLE)),
    },
    "--facts": {"default": "facts", "help": "the fact table in the SQL database"},
    "--master-table": {
        "default": "product_master",
        "help": "the master in the SQL database",
    },
    "--output": {"help": "write the whole result to this new folder as Parquet"},
    "--rows": {"type": int, "default": 10, "help": "how many rows to print"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process's arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartledger").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    try:
        options.run(Warehouse(spark, options.warehouse, options.database), options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartledger", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--database", default="warehouse", help="its name in the Spark catalog"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], None], arg_names: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])

    output_args = "--output --rows"
    report_args = f"--report-date {output_args}"
    feed_args = "transactions catalog"
    add_command("load", _load, f"{feed_args} --load-date --load-id {report_args}")
    add_command(
        "load-export",
        _load_export,
        f"{feed_args} load_date --mode --json-lines --load-id {report_args}",
    )
    add_command(
        "load-due", _load_due_batches, f"{feed_args} load_dates --load-id {report_args}"
    )
    add_command("validate", _validate, f"feed folder --load-date {output_args}")
    add_command("ingest", _ingest, "feed folder --load-date --load-id")
    add_command("ingest-lines", _ingest_lines, "data_dir --load-id")
    add_command("watch", _watch, "feed folder checkpoint --load-date --poll-seconds")
    add_command("preview", _preview, "feed --rows")
    add_command("curate", _curate, "load_dates --mode")
    add_command("backfill", _backfill, "--dates-per-step")
    add_command(
        "follow", _stream_updates, f"checkpoint --views --poll-seconds {output_args}"
    )
    add_command("merge", _merge, "merge load_dates")
    add_command("report", _report, report_args)
    add_command("analyze", _analyze, f"analysis --batches --as-of {output_args}")
    add_command("stock", _reconcile_stock, f"data_dir {output_args}")
    add_command("totals", _totals, output_args)
    add_command("export", _export, "table load_dates --to")
    add_command("database-load", _database_load, "load_date --tables")
    add_command(
        "database-report", _database_report, f"--facts --master-table {output_args}"
    )
    add_command("import", _import, "feed database_table")
    return parser


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Load valid files from both landing folders, curate their batches and build reports."""
    transactions, catalog = (
        LandingFolder(warehouse.spark, path, options.load_date)
        for path in (options.transactions, options.catalog)
    )
    reports = load_deliveries(
        warehouse, transactions, catalog, options.report_date, options.load_id
    )
    _output_reports(reports._asdict(), options)


def _load_export(warehouse: Warehouse, options: Namespace) -> None:
    """Load, curate and report on a JSON and a CSV export as one batch. Fail on invalid values."""
    reports = load_exports(
        warehouse,
        options.transactions,
        options.catalog,
        options.load_date,
        options.mode,
        options.report_date,
        options.json_lines,
        options.load_id,
    )
    _output_reports(reports._asdict(), options)


def _load_due_batches(warehouse: Warehouse, options: Namespace) -> None:
    """Load and curate due batches. Build reports only if both feeds arrived for every date."""
    paths = options.transactions, options.catalog
    folders = (LandingFolder(warehouse.spark, path) for path in paths)
    loads = load_due_feeds(warehouse, *folders, options.load_dates, options.load_id)
    loads.summary().orderBy("load_date", "feed").show(len(loads.files))
    _output_reports(loads.reports(options.report_date)._asdict(), options)


def _validate(warehouse: Warehouse, options: Namespace) -> None:
    """Validate the files in a landing folder and flag duplicates, without loading anything."""
    files_df = LandingFolder(warehouse.spark, options.folder, options.load_date).read()
    validation_df = validate_files(
        files_df.withColumnRenamed("file_path", "file_id"), FEEDS[options.feed]
    )
    _write_or_show(validation_df, options.output, options.rows)


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Append every valid file in a landing folder to the feed's raw table."""
    landing = LandingFolder(warehouse.spark, options.folder, options.load_date)
    result = ingest_files(warehouse, FEEDS[options.feed], landing, options.load_id)
    print(f"Accepted {result.accepted_files} files and refused {result.refused_files}.")


def _ingest_lines(warehouse: Warehouse, options: Namespace) -> None:
    """Append valid JSON Lines records to the raw transactions and quarantine invalid ones."""
    result = ingest_lines(
        warehouse, transaction_lines(warehouse.spark, options.data_dir), options.load_id
    )
    print(
        f"Accepted {result.accepted} lines, refused {result.refused} and skipped {result.skipped}."
    )


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally ingest new files from a landing folder, resuming from the checkpoint."""
    landing = LandingFolder(warehouse.spark, options.folder, options.load_date)
    run_config = StreamRunConfig(options.checkpoint, options.poll_seconds)
    ingest_on_arrival(
        warehouse, FEEDS[options.feed], landing, run_config
    ).awaitTermination()


def _preview(warehouse: Warehouse, options: Namespace) -> None:
    """Preview rows from the latest raw batch."""
    latest_batch_df = warehouse.raw_table_of(FEEDS[options.feed]).read_latest_batch()
    latest_batch_df.show(options.rows, truncate=False)


def _curate(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the facts and product master for the given batches."""
    curate_batches(warehouse, options.load_dates, options.mode)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Curate every raw batch not completed by a previous backfill."""
    raw_dfs = warehouse.raw_transactions.read(), warehouse.raw_catalog.read()
    backfill(warehouse, *raw_dfs, options.dates_per_step)


def _stream_updates(warehouse: Warehouse, options: Namespace) -> None:
    """Stream new raw rows into the curated tables and selected views, instead of batch curation."""
    views = {name: VIEWS[name](warehouse) for name in options.views}
    run_config = StreamRunConfig(options.checkpoint, options.poll_seconds)
    stream_raw_tables(warehouse, run_config, list(views.values()))
    _output_reports({name: view.read() for name, view in views.items()}, options)


def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the given batches into an incrementally maintained table."""
    run_job(MERGES[options.merge], warehouse, options.load_dates)


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Report top products, average order values and revenue by category."""
    _output_reports(
        build_stored_reports(warehouse, options.report_date)._asdict(), options
    )


def _analyze(warehouse: Warehouse, options: Namespace) -> None:
    """Run one report, quality check or model over the stored tables."""
    result_df = run_job(
        ANALYSES[options.analysis], warehouse, options.batches, options.as_of
    )
    _write_or_show(result_df, options.output, options.rows)


def _reconcile_stock(warehouse: Warehouse, options: Namespace) -> None:
    """Reconcile stock counts and purchase orders with sales; report discrepancies and margins."""
    facts_df = warehouse.facts.read()
    orders_df = purchase_orders(warehouse.spark, options.data_dir)
    stock_levels_df = stock_levels(warehouse.spark, options.data_dir)
    reports = {
        "stock_reconciliation": stock_reconciliation(
            stock_levels_df, orders_df, facts_df
        ),
        "fifo_gross_margin": fifo_gross_margin(facts_df, orders_df),
    }
    _output_reports(reports, options)


def _totals(warehouse: Warehouse, options: Namespace) -> None:
    """Report row counts and revenue for each stored batch, newest first."""
    totals_df = compute_warehouse_totals(warehouse).orderBy(
        "load_date", ascending=False
    )
    _write_or_show(totals_df, options.output, options.rows)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Append batches of one table to the SQL database at spark.cartledger.jdbc.url."""
    target_table = options.to or options.table
    feed = FEEDS_BY_TABLE[options.table]
    df = getattr(warehouse, options.table).read_batches(options.load_dates)
    DatabaseTable(
        warehouse.spark, _get_configured_database(warehouse), target_table, feed
    ).append(df)


def _database_load(warehouse: Warehouse, options: Namespace) -> None:
    """Append a batch to the SQL database's raw tables, then curate its facts and product master."""
    db_warehouse = DatabaseWarehouse(
        warehouse.spark, _get_configured_database(warehouse), *options.tables
    )
    raw_dfs = warehouse.raw_transactions.read(), warehouse.raw_catalog.read()
    db_warehouse.load_batch(*raw_dfs, options.load_date)


def _database_report(warehouse: Warehouse, options: Namespace) -> None:
    """Build the three headline reports from the SQL database's facts and product master."""
    table_names = {"facts": options.facts, "master": options.master_table}
    db_warehouse = DatabaseWarehouse(
        warehouse.spark, _get_configured_database(warehouse), **table_names
    )
    _output_reports(db_warehouse.reports()._asdict(), options)


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Take over a raw table from the SQL database at spark.cartledger.jdbc.url."""
    database = _get_configured_database(warehouse)
    import_history(warehouse, FEEDS[options.feed], database, options.database_table)


def _get_configured_database(warehouse: Warehouse) -> Database:
    if database := Database.from_session(warehouse.spark):
        return database
    raise SystemExit(f"Name the database in the setting {SETTINGS_PREFIX}url.")


def _output_reports(reports: Mapping[str, DataFrame], options: Namespace) -> None:
    for name, report_df in reports.items():
        print(name)
        _write_or_show(
            report_df, options.output and f"{options.output}/{name}", options.rows
        )


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=False)
