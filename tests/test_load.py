"""End-to-end tests from input files to reports, checked against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.types import StructType
from cartledger.plans.curate import curate_batches, compute_warehouse_totals
from cartledger.plans.due import MissingDeliveryError, load_due_feeds
from cartledger.plans.load import load_deliveries, load_exports, build_stored_reports
from cartledger.schemas import TRANSACTION_SCHEMA
from cartledger.sources.exports import read_catalog_export, read_transaction_export
from cartledger.sources.landing import LandingFolder
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_catalog_df,
    crashing,
    csv_text,
    json_text,
    write_landing_files,
    listing,
    sale,
    make_sales_df,
    get_data_file_mtimes,
)

SALES = [
    sale("T1", "ana", "lamp", quantity=2, price=45),
    sale("T2", "ben", "mug", quantity=12, price=8),
    sale("T3", "ana", "mug", quantity=4, price=9),
    sale("T4", "cy", "spade", quantity=1, price=30),
]
CATALOG_TEXT = (
    "product_id,product_name,category,price\n"
    "mug,Mug,Home,-8.0\n"
    "mug,Mug,Home,8.0\n"
    "lamp,Lamp,Home,50.0\n"
    "spade,,Garden,30.0\n"
    "kite,Kite,Toys,invalid_price"
)


def collect_reports(reports) -> list[dict]:
    return [dict(report_df.collect()) for report_df in reports]


def expected_reports(times: int) -> list[dict]:
    return [
        {"mug": 132 * times, "lamp": 90 * times},
        {"ana": 63, "ben": 96, "cy": 30},
        {"Home": 222 * times, "Garden": 30 * times, "Toys": 0},
    ]


@pytest.fixture
def exports(tmp_path) -> list[str]:
    files = {"sales.json": json_text(*SALES * 3), "catalog.csv": CATALOG_TEXT}
    return [f"{write_landing_files(tmp_path, files)}/{name}" for name in files]


@pytest.fixture
def landing(spark, tmp_path) -> list[LandingFolder]:
    # cut.json and short.csv are intentionally malformed.
    sales_files = {f"{DAY_2}/good.json": json_text(*SALES), f"{DAY_3}/cut.json": "[{"}
    catalog_files = {
        f"{DAY_2}/good.csv": CATALOG_TEXT,
        f"{DAY_3}/short.csv": csv_text() + "mug,Mug",
    }
    folders = write_landing_files(tmp_path / "sales", sales_files), write_landing_files(
        tmp_path / "catalog", catalog_files
    )
    return [LandingFolder(spark, folder) for folder in folders]


@pytest.fixture
def history(spark):
    sales_df = make_sales_df(
        spark, sale(price=11), sale(price=11), sale(price=12, day=DAY_2)
    )
    return sales_df, make_catalog_df(spark, listing(day=DAY_2), listing(day=DAY_3))


HISTORY_TOTALS = [
    (DAY_1, 1, 11.0, 0, 0.0),
    (DAY_2, 1, 12.0, 1, 12.0),
    (DAY_3, 0, 0.0, 1, 10.0),
]


def test_load_exports_end_to_end(warehouse, exports):
    assert collect_reports(
        load_exports(warehouse, *exports, DAY_1)
    ) == expected_reports(times=1)
    expected_master = [
        listing("mug", "Mug", "Home", 9),
        listing("lamp", "Lamp", "Home", 45),
        listing("spade", None, "Garden", 30),
        listing("kite", "Kite", "Toys", 0),
    ]
    assert_same_rows(warehouse.product_master.read(), expected_master)
    assert_same_rows(warehouse.facts.read(), SALES)


@pytest.mark.parametrize(("mode", "copies"), [("replace", 1), ("append", 2)])
def test_reloading_same_date_respects_write_mode(warehouse, exports, mode, copies):
    load_exports(warehouse, *exports, DAY_1, mode)
    reports = load_exports(warehouse, *exports, DAY_1, mode)

    assert collect_reports(reports) == expected_reports(times=copies**2)
    expected_totals = [(DAY_1, 24, 10, 4 * copies, 4 * copies, 252.0 * copies)]
    assert_same_rows(compute_warehouse_totals(warehouse), expected_totals)


def test_two_snapshots_multiply_revenue_unless_filtered_by_load_date(
    warehouse, exports
):
    load_exports(warehouse, *exports, DAY_1)

    assert collect_reports(
        load_exports(warehouse, *exports, DAY_2)
    ) == expected_reports(times=4)
    assert collect_reports(build_stored_reports(warehouse, DAY_2)) == expected_reports(
        times=1
    )


def test_export_readers_support_json_lines_and_custom_separator(
    spark, tmp_path, configure
):
    sales = [sale(f"T{n}", price=n or None) for n in range(200)]
    catalog_csv = (
        "price|extra|category|product_name|product_id\ninvalid_price|x|K|a,b|P"
    )
    write_landing_files(
        tmp_path,
        {"sales": json_text(*sales, lines=True) + "\n\n", "catalog": catalog_csv},
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})

    sales_df = read_transaction_export(
        spark, str(tmp_path / "sales"), DAY_1, lines=True
    )
    catalog_df = read_catalog_export(
        spark, str(tmp_path / "catalog"), DAY_1, separator="|"
    )

    assert_same_rows(sales_df, sales)
    assert sales_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(catalog_df, [listing(name="a,b", price=0)])


# Each case contains an intentionally invalid export.
@pytest.mark.parametrize(
    ("sales", "json_lines", "catalog", "complaint"),
    [
        (json_text(*SALES, lines=True), False, CATALOG_TEXT, "not a JSON array"),
        (json_text(*SALES) * 2, False, CATALOG_TEXT, "not a JSON array"),
        ('[{"quantity": 1}, {"quan', False, CATALOG_TEXT, "not a JSON array"),
        ("", False, CATALOG_TEXT, "not a JSON array"),
        (
            '[{"quantity": 1}, {"timestamp": "x"}]',
            False,
            CATALOG_TEXT,
            "bad timestamp: x",
        ),
        ('{"quantity": 1} {"quantity": 2}', True, CATALOG_TEXT, "not one JSON object"),
        (
            '{"quantity": 1}\n{"quantity": 2} junk',
            True,
            CATALOG_TEXT,
            "not one JSON object",
        ),
        (
            "[{}]",
            False,
            'price,category,product_id,product_name\n1,K,P,"a\n2,K,Q,b',
            "unclosed",
        ),
        ("[{}]", False, csv_text(listing()) + "P,Name,K,abc", "bad price: abc"),
        (
            "[{}]",
            False,
            "product_id,product_name,category\nP,Name,K",
            "no column price",
        ),
    ],
    ids=range(10),
)
def test_no_data_is_written_if_either_export_is_invalid(
    warehouse, tmp_path, sales, json_lines, catalog, complaint
):
    files = {"sales": sales, "catalog": catalog}
    paths = [f"{write_landing_files(tmp_path, files)}/{name}" for name in files]

    with pytest.raises(Exception, match=complaint):
        load_exports(warehouse, *paths, DAY_1, json_lines=json_lines)

    assert get_data_file_mtimes(warehouse.location) == {}


@pytest.mark.parametrize("lines", [False, True])
def test_hidden_export_file_raises_instead_of_reading_as_empty(spark, tmp_path, lines):
    path = f"{write_landing_files(tmp_path, {'_sales': json_text(sale(), lines=lines)})}/_sales"
    with pytest.raises(Exception, match="starts with an underscore"):
        read_transaction_export(spark, path, DAY_1, lines).collect()


def test_load_exports_retry_is_idempotent_after_partial_failure(warehouse, exports):
    with crashing(warehouse.raw_catalog, "load"):
        load_exports(warehouse, *exports, DAY_1, load_id="monday")

    load_exports(warehouse, *exports, DAY_1, load_id="monday")

    assert_same_rows(compute_warehouse_totals(warehouse), [(DAY_1, 12, 5, 4, 4, 252.0)])


def test_missing_delivery_on_due_date_blocks_reports(warehouse, landing, tmp_path):
    (tmp_path / "sales" / str(DAY_1)).mkdir()
    write_landing_files(tmp_path / "catalog", {f"{DAY_1}/empty.csv": ""})

    result = load_due_feeds(warehouse, *landing, [DAY_1, DAY_2], "week")

    expected_summary = [
        ("transactions", DAY_1, "missing", 0, 0, 0),
        ("catalog", DAY_1, "delivered", 1, 1, 0),
        ("transactions", DAY_2, "delivered", 1, 0, 4),
        ("catalog", DAY_2, "delivered", 1, 0, 5),
    ]
    assert_same_rows(result.summary(), expected_summary)
    with pytest.raises(MissingDeliveryError, match=f"for transactions on {DAY_1}.$"):
        result.reports()
    assert warehouse.refused_files.load_dates() == [DAY_1]
    assert collect_reports(
        load_due_feeds(warehouse, *landing, [DAY_2], "week").reports()
    ) == expected_reports(1)


def test_failed_delivery_load_can_be_retried_with_same_load_id(warehouse, landing):
    with crashing(warehouse.product_master, "publish"):
        load_deliveries(warehouse, *landing, load_id="tuesday")

    reports = load_deliveries(warehouse, *landing, load_id="tuesday")

    assert collect_reports(reports) == expected_reports(times=1)
    assert_same_rows(compute_warehouse_totals(warehouse), [(DAY_2, 4, 5, 4, 4, 252.0)])
    expected_causes = [
        ("transactions", "not a JSON array of objects"),
        ("catalog", "wrong field count"),
    ]
    assert_same_rows(
        warehouse.refused_files.read().select("feed", "cause"), expected_causes
    )


def test_no_data_is_written_if_landing_folder_is_missing(
    spark, warehouse, landing, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_deliveries(
            warehouse, landing[0], LandingFolder(spark, str(tmp_path / "nowhere"))
        )
    assert get_data_file_mtimes(warehouse.location) == {}


def test_load_handles_reordered_table_schema_and_preserves_other_partitions(
    spark, warehouse, landing
):
    reversed_schema = StructType(TRANSACTION_SCHEMA.fields[::-1])
    existing_df = make_sales_df(
        spark, sale(day=DAY_1), sale(day=DAY_2), sale(day=DAY_3)
    )
    warehouse.batch_table("raw_transactions", reversed_schema).append(existing_df)
    curate_batches(warehouse, [DAY_1, DAY_2, DAY_3])

    def get_partition_mtimes(*load_dates: date) -> list[dict]:
        return [
            get_data_file_mtimes(f"{warehouse.facts.location}/load_date={load_date}")
            for load_date in load_dates
        ]

    mtimes_before = get_partition_mtimes(DAY_1, DAY_3)
    load_deliveries(warehouse, *landing)

    expected_totals = [
        (DAY_1, 1, 0, 1, 0, 10.0),
        (DAY_2, 5, 5, 5, 4, 262.0),
        (DAY_3, 1, 0, 1, 0, 10.0),
    ]
    assert_same_rows(compute_warehouse_totals(warehouse), expected_totals)
    assert all(mtimes_before) and get_partition_mtimes(DAY_1, DAY_3) == mtimes_before
