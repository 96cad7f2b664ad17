"""JDBC round-trip tests against an embedded Derby database."""

import pytest
from pyspark.sql.functions import spark_partition_id
from cartledger.schemas import PRODUCT_SCHEMA
from cartledger.sources.database import Database
from tests.support import (
    DAY_3,
    assert_same_rows,
    make_catalog_df,
    inject_task_failure,
    listing,
    sale,
    make_sales_df,
)


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.embedded(spark)


def test_append_matches_columns_by_name_and_preserves_values(spark, database):
    first_batch = [
        listing(None, None, None, None),
        listing("", 'a "b"\r\n😀 ', " ", 0.01, DAY_3),
    ]
    reordered_df = make_catalog_df(spark, *first_batch).select(
        *reversed(PRODUCT_SCHEMA.names)
    )

    database.append(reordered_df, "listings")
    database.append(make_catalog_df(spark, listing()), "listings")

    stored_df = database.read(spark, "listings").select(*PRODUCT_SCHEMA.names)
    assert stored_df.dtypes == make_catalog_df(spark).dtypes
    assert_same_rows(stored_df, [*first_batch, listing()])


def test_failed_append_adds_no_rows_and_drops_staging_table(spark, database):
    sales_df = make_sales_df(spark, *(sale(quantity=n) for n in range(50)))
    # The check constraint rejects one row after all rows have been staged.
    database._execute(
        spark, "CREATE TABLE checked (quantity INT CHECK (quantity < 49))"
    )

    with pytest.raises(Exception, match="check constraint"):
        database.append(sales_df.select("quantity"), "checked")
    with pytest.raises(Exception, match="made to fail"):
        database.append(
            inject_task_failure(sales_df.select("quantity"), "quantity", 20), "checked"
        )

    assert database.read(spark, "checked", split_on="quantity").isEmpty()
    tables = (
        spark.read.jdbc(database.url, "sys.systables").select("tablename").collect()
    )
    assert [name for (name,) in tables if name.startswith("CHECKED")] == ["CHECKED"]


def test_duplicate_task_commits_append_rows_exactly_once(spark, database, monkeypatch):
    original_save = Database._save
    duplicated_tables = []

    def duplicate_first_overwrite(self, df, table, mode):
        original_save(self, df, table, mode)
        if mode == "overwrite" and not duplicated_tables:
            duplicated_tables.append(table)
            original_save(self, df, table, "append")

    monkeypatch.setattr(Database, "_save", duplicate_first_overwrite)
    database.append(make_sales_df(spark, sale(), sale()), "retried")

    assert duplicated_tables
    assert_same_rows(database.read(spark, "retried"), [sale(), sale()])


def test_partitioned_read_returns_each_row_once(spark, database):
    rows = [sale(quantity=quantity) for quantity in (None, -3, 0, 1, 1, 50, 51)]
    database.append(make_sales_df(spark, *rows), "quantities")

    stored_df = database.read(spark, "quantities", split_on="quantity")

    assert stored_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(stored_df, rows)


def test_new_table_is_created_atomically_by_rename(spark, database, monkeypatch):
    original_execute = Database._execute
    statement_types = []

    def record_and_execute(self, spark, statement):
        statement_types.append(statement.split()[0])
        original_execute(self, spark, statement)

    sales_df = make_sales_df(spark, sale("a"), sale("b"))
    with pytest.raises(Exception, match="made to fail"):
        database.append(inject_task_failure(sales_df, "transaction_id", "b"), "fresh")
    assert not database.exists(spark, "fresh")

    monkeypatch.setattr(Database, "_execute", record_and_execute)
    database.append(sales_df, "fresh")
    assert statement_types == ["RENAME"]


def test_from_session_reads_jdbc_config(spark, configure):
    assert Database.from_session(spark) is None
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:mysql://db.invalid/shop",
        "password": "not-real",
        "connections": "3",
    }
    configure(
        {f"spark.cartledger.jdbc.{name}": value for name, value in settings.items()}
    )

    configured_db = Database.from_session(spark)

    assert configured_db == Database(
        settings["url"], {"password": "not-real"}, connections=3
    )
    assert "not-real" not in repr(configured_db)
