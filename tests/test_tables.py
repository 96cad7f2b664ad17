"""Test that warehouse table writes update the targeted data and leave the rest unchanged."""

import pytest
from pyspark.sql.functions import lit

from cartledger.schemas import TRANSACTION_SCHEMA, build_schema
from cartledger.sources.tables import BatchTable
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    inject_task_failure,
    get_final_plan,
    make_df,
    sale,
    make_sales_df,
    get_data_file_mtimes,
)

EXISTING_SALES = [sale("old", day=DAY_1), sale("old", day=DAY_2)]
ENTRY_SCHEMA = build_schema(name="string", part="string", value="integer")


@pytest.fixture
def facts(spark, warehouse) -> BatchTable:
    warehouse.facts.publish(make_sales_df(spark, *EXISTING_SALES), [DAY_1, DAY_2])
    return warehouse.facts


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse.scratch(warehouse.spark, warehouse.location)


def create_keyed_table(warehouse: Warehouse, **options):
    return warehouse.keyed_table(
        "entries", ENTRY_SCHEMA, key=["name", "part"], **options
    )


def test_ensure_creates_missing_table(spark, warehouse, tmp_path):
    table = BatchTable(
        spark, f"{warehouse.database}.sales", str(tmp_path / "a b"), TRANSACTION_SCHEMA
    )
    assert not table.exists()
    assert table.ensure().exists()
    assert table.read().schema == TRANSACTION_SCHEMA
    assert table.read_latest_batch().isEmpty()


def test_append_matches_columns_by_name(spark, facts):
    df = make_sales_df(spark, sale("new")).select(*reversed(TRANSACTION_SCHEMA.names))

    facts.append(df.drop("customer_id").withColumn("extra", lit(1)))

    assert_same_rows(facts.read(), [*EXISTING_SALES, sale("new", customer=None)])


def test_replacing_batch_leaves_other_partitions_unchanged(spark, facts):
    mtimes_before = get_data_file_mtimes(f"{facts.location}/load_date={DAY_1}")
    correction_df = make_sales_df(
        spark, sale("new", day=DAY_2), sale("not asked for", day=DAY_1)
    )

    for _ in range(2):
        facts.publish(correction_df, [DAY_2])

    assert_same_rows(facts.read(), [EXISTING_SALES[0], sale("new", day=DAY_2)])
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{facts.location}/load_date={DAY_1}") == mtimes_before
    )


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_preserves_existing_batch(spark, warehouse, facts, mode):
    df = make_sales_df(
        spark, *(sale(f"T{n}", quantity=n) for n in range(8))
    ).repartition(4)

    with pytest.raises(Exception, match="made to fail"):
        facts.publish(inject_task_failure(df, "quantity", 5), [DAY_1], mode)

    assert_same_rows(facts.read(), EXISTING_SALES)
    assert_same_rows(reopen_warehouse(warehouse).facts.read(), EXISTING_SALES)


def test_empty_replacement_permanently_deletes_batch(spark, warehouse, facts):
    facts.publish(make_sales_df(spark, sale(day=DAY_3)), [DAY_1, DAY_3])
    facts.publish(make_sales_df(spark), [DAY_3])

    for table in (facts, reopen_warehouse(warehouse).facts):
        assert table.load_dates() == [DAY_2]
        assert_same_rows(table.read_latest_batch(), EXISTING_SALES[1:])
    facts.append(make_sales_df(spark, sale("new")))
    assert_same_rows(facts.read(), [EXISTING_SALES[1], sale("new")])


def test_publish_rejects_unknown_write_mode(spark, facts):
    with pytest.raises(ValueError, match="overwrite"):
        facts.publish(make_sales_df(spark), [DAY_1], "overwrite")


def test_read_latest_batch_prunes_other_partitions_after_reopen(warehouse, facts):
    mtimes_before = get_data_file_mtimes(facts.location)
    reopened = reopen_warehouse(warehouse).facts
    assert get_data_file_mtimes(facts.location) == mtimes_before

    for file in get_data_file_mtimes(f"{facts.location}/load_date={DAY_1}"):
        file.write_bytes(b"made unreadable for the test")

    assert_same_rows(reopened.read_latest_batch(), EXISTING_SALES[1:])


def test_upsert_keeps_latest_row_per_key(spark, warehouse):
    table = create_keyed_table(warehouse)

    table.upsert(
        make_df(spark, [("a", None, 1), (None, "a", 2), (None, None, 3)], ENTRY_SCHEMA)
    )
    table.upsert(
        make_df(spark, [("a", None, None), (None, None, 5), ("b", "", 6)], ENTRY_SCHEMA)
    )

    expected = [("a", None, None), (None, "a", 2), (None, None, 5), ("b", "", 6)]
    assert_same_rows(table.read(), expected)
    assert "Exchange" not in get_final_plan(table.read())


def test_upsert_is_idempotent_per_load_id(spark, warehouse):
    create_keyed_table(warehouse).upsert(
        make_df(spark, [("a", "x", 1)], ENTRY_SCHEMA), "2024-07-05T02:00/1"
    )
    reopened = create_keyed_table(reopen_warehouse(warehouse))

    reopened.upsert(make_df(spark, [("a", "x", 2)], ENTRY_SCHEMA), "2024-07-05T02:00/1")

    assert_same_rows(reopened.read(), [("a", "x", 1)])


def test_insert_missing_preserves_existing_rows(spark, warehouse):
    table = create_keyed_table(warehouse)

    table.insert_missing(
        make_df(spark, [("a", None, 1), (None, None, 1)], ENTRY_SCHEMA)
    )
    table.insert_missing(
        make_df(spark, [("a", None, 2), (None, "a", 2), (None, None, 2)], ENTRY_SCHEMA)
    )

    assert_same_rows(table.read(), [("a", None, 1), (None, "a", 2), (None, None, 1)])


def test_read_matches_stored_rows_on_partial_key(spark, warehouse):
    table = create_keyed_table(warehouse, match_on=["name"])
    table.upsert(
        make_df(spark, [("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], ENTRY_SCHEMA)
    )

    matched_df = table.read(matching=make_df(spark, [("a", "z", 0)], ENTRY_SCHEMA))

    assert_same_rows(matched_df, [("a", "x", 1), ("a", "y", 2)])


def test_read_starts_from_latest_snapshot(spark, warehouse):
    table = create_keyed_table(warehouse, merges_per_copy=2)
    for i in range(4):
        table.upsert(
            make_df(spark, [("a", "", i), (str(i), "", 0)], ENTRY_SCHEMA), f"n{i}"
        )

    for file in get_data_file_mtimes(
        f"{warehouse.location}/entries/buckets=8/merge_number=1"
    ):
        file.write_bytes(b"made unreadable for the test")

    assert_same_rows(table.read(), [("a", "", 3), *((str(n), "", 0) for n in range(4))])
    assert table.load_ids() >= {"n0", "n1", "n2", "n3"}


def test_keyed_table_keeps_bucket_count_with_fewer_shuffle_partitions(
    spark, warehouse, configure
):
    create_keyed_table(warehouse).upsert(
        make_df(spark, [(str(n), "", 1) for n in range(40)], ENTRY_SCHEMA)
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    reopened = create_keyed_table(reopen_warehouse(warehouse))
    updates = [(str(n), "", 2) for n in range(40)]

    reopened.upsert(make_df(spark, updates, ENTRY_SCHEMA))

    assert_same_rows(reopened.read(), updates)
