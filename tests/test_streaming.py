"""Test that streams produce the same tables as a batch run across stops, crashes and restarts."""

import os
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from cartledger.plans.curate import curate_batches, publish_master
from cartledger.plans.load import build_stored_reports
from cartledger.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA
from cartledger.sources import landing as landing_module
from cartledger.sources.curated import FactTable
from cartledger.sources.feeds import CATALOG_FEED, TRANSACTIONS_FEED
from cartledger.sources.keyed_table import KeyedTable
from cartledger.sources.landing import LandingFolder
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.bursts import PurchaseBursts
from cartledger.streaming.facts import add_facts, curate_on_arrival
from cartledger.streaming.follow import stream_raw_tables
from cartledger.streaming.ingest import ingest_on_arrival
from cartledger.streaming.master import reprice_on_arrival
from cartledger.streaming.runner import StreamRunConfig, read_parquet_stream
from cartledger.streaming.views import (
    AverageOrderValue,
    CategoryRevenue,
    DailyTopProducts,
)
from tests.support import (
    DAY_1,
    DAY_2,
    assert_same_rows,
    make_catalog_df,
    crashing,
    csv_text,
    make_df,
    json_text,
    write_landing_files,
    listing,
    count_scanned_rows,
    sale,
    make_sales_df,
    get_data_file_mtimes,
    collect_with_shuffle_count,
)

SALE_DAY = date(2024, 7, 1)


class StreamingInputDirectory:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def receive(self, *rows):
        make_df(self.spark, rows, self.schema).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def run(tmp_path) -> StreamRunConfig:
    return StreamRunConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def sales(spark, tmp_path) -> StreamingInputDirectory:
    return StreamingInputDirectory(spark, tmp_path / "sales", TRANSACTION_SCHEMA)


@pytest.mark.parametrize(
    ("feed", "row", "text_of"),
    [(TRANSACTIONS_FEED, sale, json_text), (CATALOG_FEED, listing, csv_text)],
)
def test_files_load_exactly_once_after_crash(
    spark, warehouse, tmp_path, run, feed, row, text_of
):
    # The malformed files are intentional test inputs.
    initial_files = {
        f"{DAY_1}/a": text_of(row("a")),
        f"{DAY_1}/broken": '"',
        f"{DAY_1}/empty": "",
    }
    landing = LandingFolder(spark, write_landing_files(tmp_path / "in", initial_files))
    with crashing(warehouse.refused_files, "load"):
        ingest_on_arrival(warehouse, feed, landing, run).awaitTermination()

    write_landing_files(
        tmp_path / "in",
        {f"{DAY_1}/same": text_of(row("a")), f"{DAY_2}/old": text_of(row("b"))},
    )
    os.utime(tmp_path / "in" / f"{DAY_2}/old", (0, 0))
    reopened = Warehouse.scratch(spark, warehouse.location)
    ingest_on_arrival(reopened, feed, landing, run).awaitTermination()

    assert_same_rows(
        reopened.raw_table_of(feed).read(), [row("a"), row("a"), row("b", day=DAY_2)]
    )
    rejected_df = reopened.refused_files.read().select(
        substring_index("file_path", "/", -1)
    )
    assert_same_rows(rejected_df, [("broken",), ("empty",)])


def test_polling_stream_ingests_new_files_while_running(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, write_landing_files(tmp_path / "in", {}), DAY_1)
    run_config = StreamRunConfig(str(tmp_path / "checkpoint"), poll_seconds=1)
    stream = ingest_on_arrival(warehouse, CATALOG_FEED, landing, run_config)
    try:
        write_landing_files(tmp_path, {"a.csv": csv_text(listing())})
        (tmp_path / "a.csv").rename(tmp_path / "in" / "a.csv")
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()

    assert_same_rows(warehouse.raw_catalog.read(), [listing()])


@pytest.mark.parametrize("folders_have_times", [True, False])
def test_running_stream_lists_only_modified_directories(
    spark, warehouse, tmp_path, monkeypatch, folders_have_times
):
    landing = LandingFolder(
        spark, write_landing_files(tmp_path / "in", {f"{DAY_1}/a": csv_text(listing())})
    )
    if not folders_have_times:
        subfolders = LandingFolder.subfolders
        monkeypatch.setattr(
            LandingFolder, "subfolders", lambda _: dict.fromkeys(subfolders(_), 0)
        )
    run_config = StreamRunConfig(str(tmp_path / "checkpoint"), poll_seconds=1)
    (tmp_path / "in" / str(DAY_2)).mkdir()
    stream = ingest_on_arrival(warehouse, CATALOG_FEED, landing, run_config)
    try:
        stream.processAllAvailable()
        original_list_unscanned = landing_module.list_unscanned
        with patch.object(
            landing_module, "list_unscanned", wraps=original_list_unscanned
        ) as list_spy:
            write_landing_files(
                tmp_path, {f"in/{DAY_2}/empty": "", "b": csv_text(listing())}
            )
            (tmp_path / "b").rename(tmp_path / f"in/{DAY_2}/b")
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        stream.stop()

    assert [call.args[2:] for call in list_spy.call_args_list] == [(), ([str(DAY_2)],)]
    assert_same_rows(warehouse.refused_files.read().select("load_date"), [(DAY_2,)])


def test_ingest_rejects_table_without_load_id(spark, warehouse, tmp_path, run):
    warehouse.batch_table("raw_catalog", PRODUCT_SCHEMA)
    with pytest.raises(ValueError, match="no load_id"):
        ingest_on_arrival(
            warehouse, CATALOG_FEED, LandingFolder(spark, str(tmp_path)), run
        )


@pytest.mark.parametrize("after_storing_facts", [False, True])
def test_views_count_facts_exactly_once_after_crash(
    spark, warehouse, sales, run, after_storing_facts
):
    catalog = [listing("A"), listing("B", category=None), listing("A", day=DAY_2)]
    publish_master(warehouse, make_catalog_df(spark, *catalog), [DAY_1, DAY_2])
    views = (
        AverageOrderValue(warehouse),
        CategoryRevenue(warehouse),
        DailyTopProducts(warehouse),
    )
    initial_sales = [
        sale(product=name, price=price)
        for name, price in [("A", 30), ("B", 20), ("C", 9)]
    ]
    initial_sales.append(sale(None, None, None, None, None, None))
    late_sales = [
        sale(product="A", quantity=-1, price=25),
        sale(product="B", price=6, at="1999-01-01"),
    ]

    sales.receive(*initial_sales, *initial_sales)
    curate_on_arrival(warehouse, sales.stream, run, views).awaitTermination()
    sales.receive(*late_sales, *initial_sales)
    with crashing(FactTable, "append_by_hour", afterwards=after_storing_facts):
        curate_on_arrival(warehouse, sales.stream, run, views).awaitTermination()
    curate_on_arrival(warehouse, sales.stream, run, views).awaitTermination()

    averages_df, revenue_df, top_products_df = (view.read() for view in views)
    assert_same_rows(warehouse.facts.read(), initial_sales + late_sales)
    assert_same_rows(averages_df, [("C", 5, 40.0, 8.0), (None, 0, 0.0, None)])
    assert_same_rows(
        revenue_df, [(DAY_1, "K", 5.0), (DAY_1, None, 26.0), (DAY_2, "K", 0.0)]
    )
    expected_ranking = [
        (SALE_DAY, 1, "B", 20.0),
        (SALE_DAY, 2, "C", 9.0),
        (date(1999, 1, 1), 1, "B", 6.0),
    ]
    assert_same_rows(top_products_df, expected_ranking)


def test_product_master_is_repriced_in_any_arrival_order(
    spark, warehouse, tmp_path, sales, run
):
    catalog = StreamingInputDirectory(spark, tmp_path / "catalog", PRODUCT_SCHEMA)

    def run_repricing():
        reprice_on_arrival(
            warehouse, catalog.stream, sales.stream, run
        ).awaitTermination()

    catalog.receive(
        listing("A", price=5), listing("A", price=6), listing("C", price=-1)
    )
    sales.receive(
        sale(product="A", price=7), sale(product="B", price=20), sale(product="C")
    )
    run_repricing()
    assert_same_rows(warehouse.product_master.read(), [listing("A", price=7)] * 2)

    catalog.receive(listing("A", price=5), listing("B"), listing("B", day=DAY_2))
    sales.receive(sale(product="A", price=8), sale(product="B", price=19))
    with crashing(warehouse.product_master.streamed, "upsert"):
        run_repricing()
    run_repricing()

    expected = [
        *[listing("A", price=8)] * 2,
        listing("B", price=20),
        listing("B", day=DAY_2),
    ]
    assert_same_rows(warehouse.product_master.read(), expected)


def test_category_revenue_matches_batch_report_when_catalog_spans_two_loads(
    spark, warehouse, run
):
    view = CategoryRevenue(warehouse)
    transactions = sale(product="A", price=10), sale(product="B", price=70)
    warehouse.raw_transactions.load(make_sales_df(spark, *transactions))
    for product in "AB":
        curate_batches(warehouse, [DAY_1] if product == "B" else [])
        warehouse.raw_catalog.load(
            make_catalog_df(spark, listing(product, category=product))
        )
        stream_raw_tables(warehouse, run, [view])

    assert_same_rows(view.read(), [(DAY_1, "A", 10.0), (DAY_1, "B", 70.0)])
    assert_same_rows(
        build_stored_reports(warehouse).revenue_by_category,
        view.read().drop("load_date"),
    )


def test_small_load_scans_and_rewrites_few_rows_of_large_batch(spark, warehouse, run):
    timestamps = (datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(300_000))
    initial_sales = [
        sale(f"T{n}", product=f"P{n % 5000}", at=ts) for n, ts in enumerate(timestamps)
    ]
    warehouse.raw_transactions.load(make_sales_df(spark, *initial_sales, sale(at=None)))
    warehouse.raw_catalog.load(
        make_catalog_df(spark, *(listing(f"P{n}") for n in range(5000)))
    )
    stream_raw_tables(warehouse, run)
    higher_priced_sale = sale("new", product="P7", price=99, at=initial_sales[-1][-2])
    warehouse.raw_transactions.load(
        make_sales_df(spark, initial_sales[-1], sale(at=None), higher_priced_sale)
    )
    mtimes_before = get_data_file_mtimes(warehouse.location)

    with patch.object(
        warehouse.facts, "read_around", wraps=warehouse.facts.read_around
    ) as read_spy:
        stream_raw_tables(warehouse, run)

    assert (
        count_scanned_rows(warehouse.facts.read_around(*read_spy.call_args.args))
        < len(initial_sales) / 4
    )
    new_files = get_data_file_mtimes(warehouse.location).keys() - mtimes_before.keys()
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 3
    assert warehouse.facts.read().count() == len(initial_sales) + 2
    assert_same_rows(
        warehouse.product_master.read().filter("price > 10"), [listing("P7", price=99)]
    )


def test_late_checkouts_raise_and_update_alerts_across_midnight(warehouse, sales, run):
    bursts = PurchaseBursts(warehouse)

    def make_alerts(**counts: int) -> list[tuple]:
        start_minutes = {"at_2330": 30, "at_2340": 40, "at_2350": 50}
        return [
            ("C", datetime(2024, 7, 1, 23, start_minutes[window]), n)
            for window, n in counts.items()
        ]

    timestamps = [
        "2024-07-01 23:40",
        "2024-07-01 23:55",
        "2024-07-02 00:00",
        "2024-07-02 00:00",
    ]
    sales.receive(
        *(sale(at=ts) for ts in timestamps), sale(quantity=-1, at="2024-07-01 23:56")
    )
    bursts.watch(sales.stream, run).awaitTermination()
    assert_same_rows(bursts.read(), make_alerts(at_2340=3))

    sales.receive(
        sale(at="2024-07-01 23:50"), sale("again", at=timestamps[0], day=DAY_2)
    )
    with crashing(KeyedTable, "upsert"):
        bursts.watch(sales.stream, run).awaitTermination()
    bursts.watch(sales.stream, run).awaitTermination()

    assert_same_rows(bursts.read(), make_alerts(at_2330=3, at_2340=4, at_2350=3))


def test_add_facts_shuffles_few_stored_rows_without_broadcast(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_sales = [
        sale(None, None, None, None, None, None),
        *(sale(f"T{n}") for n in range(20_000)),
    ]
    add_facts(warehouse, [], make_sales_df(spark, *stored_sales), "first")

    with patch.object(warehouse.facts, "append_by_hour") as append_mock:
        add_facts(
            warehouse,
            [],
            make_sales_df(spark, *stored_sales[:10], sale("new")),
            "second",
        )
    new_rows, shuffled_row_count = collect_with_shuffle_count(
        lambda: append_mock.call_args.args[0]
    )

    assert_same_rows(new_rows, [sale("new")])
    assert shuffled_row_count < len(stored_sales) / 100


def test_top_products_distinguishes_revenues_beyond_double_precision(spark, warehouse):
    view = DailyTopProducts(warehouse, k=1)
    high_price = 10**15
    rows = [
        sale(product="A", price=high_price),
        sale(product="B", price=f"{high_price}.01"),
    ]

    add_facts(warehouse, [view], make_sales_df(spark, *rows), "first")

    assert_same_rows(view.read(), [(SALE_DAY, 1, "B", float(high_price))])
