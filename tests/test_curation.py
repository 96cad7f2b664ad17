"""Unit tests for curation and headline report rules, using minimal datasets."""

import pytest

from cartledger.operators.batches import preview
from cartledger.operators.curation import deduplicate_transactions, product_master
from tests.support import (
    DAY_2,
    assert_same_rows,
    make_catalog_df,
    listing,
    money,
    sale,
    make_sales_df,
)


def test_removes_only_exact_duplicates_within_batch(spark):
    facts = [
        sale(),
        sale(quantity=2),
        sale(day=DAY_2),
        sale("t"),
        sale(None, None, None, None),
    ]
    assert_same_rows(
        deduplicate_transactions(make_sales_df(spark, *facts, *facts)), facts
    )


@pytest.mark.parametrize(
    ("listed", "sales", "expected"),
    [
        pytest.param(
            [50], [sale(price=30), sale(price=40)], [40], id="highest paid wins"
        ),
        pytest.param([0], [sale(price=25, quantity=-1)], [25], id="returns count"),
        pytest.param(
            [50], [sale(price=0), sale(price=-5)], [50], id="only positive prices"
        ),
        pytest.param([50], [sale(price=60, day=DAY_2)], [50], id="only the same batch"),
        pytest.param(
            [10, 10, 12], [sale(price=15)], [15, 15], id="rival rows both stay"
        ),
        pytest.param(
            [None, -1], [sale(price=15)], [], id="unusable prices drop the row"
        ),
    ],
)
def test_product_master_prices(spark, listed, sales, expected):
    catalog_df = make_catalog_df(spark, *(listing(price=price) for price in listed))
    master_df = product_master(catalog_df, make_sales_df(spark, *sales))
    assert [row.price for row in master_df.collect()] == [
        money(price) for price in expected
    ]


def test_preview_uses_latest_batch_and_prints_only_with_show(spark, capsys):
    latest_rows = [
        sale(f"an id too long for a narrow column {n}", day=DAY_2) for n in range(12)
    ]
    sales_df = make_sales_df(spark, sale(), *latest_rows)

    preview_rows = {tuple(row) for row in preview(sales_df).collect()}
    assert len(preview_rows) == 10 and preview_rows < set(latest_rows)
    assert capsys.readouterr().out == ""

    preview(sales_df, show=True)
    assert capsys.readouterr().out.count("an id too long for a narrow column") == 10
