"""Test stock reports and data quality checks on synthetic cases with hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from cartledger.operators.curation import deduplicate_transactions
from cartledger.quality.batches import batch_drift
from cartledger.quality.corrections import corrected_category_revenue
from cartledger.quality.spellings import miskeyed_ids, misspelled_categories
from cartledger.reports.inventory import reorder_points, suspected_stockouts
from cartledger.reports.products import match_returns
from cartledger.reports.stock import fifo_gross_margin, stock_reconciliation
from cartledger.sources.dataset import PURCHASE_ORDER_SCHEMA, STOCK_LEVEL_SCHEMA
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_catalog_df,
    make_df,
    listing,
    money,
    sale,
    make_sales_df,
    collect_with_shuffle_count,
)


def order(
    order_id: int, quantity: int, cost: float | None, received_on: date | None
) -> tuple:
    return order_id, "P", quantity, money(cost), DAY_1, received_on


def test_reorder_point_is_lead_time_demand_plus_safety_stock(spark):
    # Daily demand of 1, 0, 3 and 4 units has mean 2 and variance 2.5.
    rows = [
        sale(quantity=n, at=datetime(2024, 7, day))
        for day, n in [(1, 1), (3, 3), (4, 4)]
    ]
    safety_stock = 1.6448536269514722 * math.sqrt(4 * 2.5)
    result_df = reorder_points(make_sales_df(spark, *rows), lead_days=4)
    assert_same_rows(result_df, [("P", 8.0, safety_stock, 8 + safety_stock)])


def test_outlier_is_replaced_by_typical_quantity_with_only_two_sales(spark):
    rows = sale(quantity=100, at=datetime(2024, 7, 1)), sale(
        quantity=2, at=datetime(2024, 7, 2)
    )
    assert_same_rows(
        reorder_points(make_sales_df(spark, *rows)), [("P", 14.0, 0.0, 14.0)]
    )


@pytest.mark.parametrize("sales", [1, 25])
def test_reorder_point_is_robust_to_100x_quantity_outlier(spark, sales):
    rows = [
        sale(
            product=name,
            quantity=(n % 2 + 1) * (1 if n else factor),
            at=datetime(2024, 7, n + 1),
        )
        for name, factor in {"right": 1, "mistyped": 100}.items()
        for n in range(sales)
    ]
    result_df = reorder_points(make_sales_df(spark, *rows)).select(
        "product_id", "reorder_point"
    )
    by_product = dict(result_df.collect())
    assert by_product["mistyped"] == pytest.approx(by_product["right"], rel=0.05)


def test_long_sales_gap_flags_stockout_only_for_products_sold_daily(spark):
    daily_sales = [
        sale(quantity=3, at=datetime(2024, 7, n))
        for n in (*range(1, 11), *range(21, 31))
    ]
    sparse_sales = [sale(product="rare", at=datetime(2024, 7, n)) for n in (1, 12, 30)]

    stockouts_df = suspected_stockouts(
        make_sales_df(spark, *daily_sales, *sparse_sales)
    )

    assert_same_rows(
        stockouts_df, [("P", date(2024, 7, 11), 10, (10 / 30) ** 10, 30.0)]
    )


def test_miskeyed_ids_map_to_most_frequent_spelling(spark):
    rows = [sale(f"T{n}", product="P1") for n in range(3)]
    rows += [
        sale(product="p1", price=7),
        sale(product=" P1"),
        sale(customer="c ", product="P 1"),
    ]
    expected = [
        ("product", "p1", "P1", 1, 7.0),
        ("product", " P1", "P1", 1, 10.0),
        ("customer", "c ", "C", 1, 10.0),
    ]
    assert_same_rows(miskeyed_ids(make_sales_df(spark, *rows)), expected)


def test_category_is_flagged_as_misspelled_when_similar_and_rare(spark):
    sizes = {
        "Kitchen": 10,
        "KITCHEN ": 1,
        "Kitchn": 2,
        "Kitten": 3,
        "Kitsch": 1,
        "Toys": 1,
    }
    rows = [
        listing(f"P{n}", category=name)
        for name, size in sizes.items()
        for n in range(size)
    ]
    expected = [("KITCHEN ", 1, "Kitchen", 0), ("Kitchn", 2, "Kitchen", 1)]
    assert_same_rows(misspelled_categories(make_catalog_df(spark, *rows)), expected)


def test_batch_drift_flags_null_rate_spike(spark):
    rows = [
        sale(f"T{n}", customer=None if n < null_count else "C", day=day)
        for day, null_count in {DAY_1: 10, DAY_2: 10, DAY_3: 40}.items()
        for n in range(100)
    ]
    # The pooled null rate for customer IDs is 20%.
    z_score = (0.4 - 0.1) / math.sqrt(0.2 * 0.8 * (1 / 100 + 1 / 200))

    drifted_df = batch_drift(make_sales_df(spark, *rows)).filter("drifted")

    assert_same_rows(drifted_df, [(DAY_3, "null_customers", 0.4, 0.1, z_score, True)])


def test_corrected_revenue_deducts_each_error_once(spark):
    redelivered = [sale("again", "ana", price=100, day=day) for day in (DAY_1, DAY_2)]
    corrected = [
        sale("fixed", "ben", price=50),
        sale("fixed", "ben", price=20, day=DAY_2),
    ]
    double_charged = [
        sale(f"T{n}", "cy", price=3, at=f"2024-07-01 12:00:0{n}") for n in (1, 2)
    ]
    facts_df = make_sales_df(spark, *redelivered, *corrected, *double_charged)

    revenue_df = corrected_category_revenue(facts_df, make_catalog_df(spark, listing()))

    assert_same_rows(revenue_df, [("K", 276.0, 150.0, 3.0, 123.0)])


def test_reconciliation_detects_shrinkage_at_next_stock_count(spark):
    stock_counts = [
        ("P", date(2024, 7, 1), 10),
        ("P", DAY_1, 12),
        ("P", DAY_3, 9),
        ("P", DAY_3, 50),
    ]
    orders = [order(1, 5, 1, date(2024, 7, 2)), order(2, 99, 1, None)]
    sales = [sale(quantity=3, at="2024-07-05 23:59", day=day) for day in (DAY_1, DAY_2)]
    sales += [sale(at="2024-07-06 00:00"), sale(quantity=-1, at="2024-07-06 10:00")]

    discrepancies_df = stock_reconciliation(
        make_df(spark, stock_counts, STOCK_LEVEL_SCHEMA),
        make_df(spark, orders, PURCHASE_ORDER_SCHEMA),
        make_sales_df(spark, *sales),
    )

    assert_same_rows(discrepancies_df, [("P", DAY_3, DAY_1, 0, 1, 11, 9, -2)])


def test_fifo_gross_margin_consumes_oldest_stock_first(spark):
    orders = [order(3, 4, 1, DAY_1), order(1, 2, None, DAY_2), order(2, 3, 5, DAY_2)]
    sales = [
        sale(quantity=3, at="2024-05-31 23:59"),
        sale(quantity=7, at="2024-06-01 00:00"),
    ]

    margins_df = fifo_gross_margin(
        make_sales_df(spark, *sales), make_df(spark, orders, PURCHASE_ORDER_SCHEMA)
    )

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    expected = [("P", may, 3, 0, 30.0, 3.0, 27.0), ("P", june, 7, 3, 70.0, 16.0, 54.0)]
    assert_same_rows(margins_df, expected)


def test_match_returns_avoids_shuffling_unrelated_purchases(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    purchases = [sale(f"T{n}", f"C{n}") for n in range(20_000)]
    facts_df = deduplicate_transactions(
        make_sales_df(spark, *purchases, sale("R", "C7", quantity=-1))
    )

    returns, shuffled_row_count = collect_with_shuffle_count(
        lambda: match_returns(facts_df)
    )

    assert [(row.transaction_id, row.sale_id) for row in returns] == [("R", "T7")]
    assert shuffled_row_count < len(purchases) / 100
