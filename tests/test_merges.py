"""Tests that merges produce the same tables with late batches, replays and retries after failure."""

from importlib.resources import files

import pytest

from cartledger.merges import products, totals, transactions
from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.sources.dataset import raw_catalog, raw_transactions
from cartledger.sources.keyed_table import KeyedTable
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    crashing,
    sale,
    make_sales_df,
    get_data_file_mtimes,
)

# Each inner list selects the batches for one merge run, as indices into the five load dates.
IN_ORDER_REPLAY_SCHEDULE = [[0], [0, 1, 2], [3, 4], [1, 4]]
OUT_OF_ORDER_SCHEDULE = [[3], [0, 4], [1, 2, 3], [0]]


def read_merge_sql(name: str) -> str:
    return (files("cartledger.merges") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def build_merge_batches(df, schedule):
    load_dates = collect_load_dates(df)
    return [
        filter_by_load_dates(df, [load_dates[i] for i in indices])
        for indices in schedule
    ]


@pytest.mark.parametrize(
    ("merge", "schedule"),
    [
        (transactions.upsert_transaction_versions, OUT_OF_ORDER_SCHEDULE),
        (transactions.merge_first_deliveries, IN_ORDER_REPLAY_SCHEDULE),
        (totals.merge_customer_totals, OUT_OF_ORDER_SCHEDULE),
        (totals.restate_daily_revenue, OUT_OF_ORDER_SCHEDULE),
    ],
)
def test_incremental_transaction_merges_match_reference_sql(
    spark, warehouse, odd_dir, merge, schedule
):
    for batch_df in build_merge_batches(raw_transactions(spark, odd_dir), schedule):
        mtimes_before = get_data_file_mtimes(warehouse.location)
        merged_df = merge(Warehouse.scratch(spark, warehouse.location), batch_df)
        assert mtimes_before.items() <= get_data_file_mtimes(warehouse.location).items()

    assert_matches_sql(merged_df, odd_dir, read_merge_sql(merge.__name__))


def test_older_catalog_does_not_overwrite_newer_product(spark, warehouse, odd_dir):
    sales_df = raw_transactions(spark, odd_dir)
    for batch_df in build_merge_batches(
        raw_catalog(spark, odd_dir), OUT_OF_ORDER_SCHEDULE
    ):
        merged_df = products.upsert_current_products(warehouse, batch_df, sales_df)

    assert_matches_sql(merged_df, odd_dir, read_merge_sql("upsert_current_products"))


def test_replayed_catalog_creates_no_new_version(spark, warehouse, odd_dir):
    for batch_df in build_merge_batches(
        raw_catalog(spark, odd_dir), IN_ORDER_REPLAY_SCHEDULE
    ):
        merged_df = products.merge_product_history(warehouse, batch_df)

    assert_matches_sql(merged_df, odd_dir, read_merge_sql("product_history"))


def test_retry_after_failed_merge_counts_batch_once(spark, warehouse):
    batch_df = make_sales_df(spark, sale(price=7))
    with crashing(KeyedTable, "merge"):
        totals.merge_customer_totals(warehouse, batch_df)

    merged_df = totals.merge_customer_totals(warehouse, batch_df)

    assert merged_df.select("revenue", "batches").collect() == [(7, 1)]
