"""Test skew handling when one key holds a third of the rows and no table can be broadcast."""

import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartledger import session
from cartledger.operators.centrality import Graph, neighbour_counts
from cartledger.operators.joins import lookup, salted_join
from cartledger.operators.ranking import ranked_top_k
from cartledger.reports.queries import products_bought_together
from cartledger.reports.stock import stock_reconciliation
from cartledger.schemas import build_schema
from cartledger.sources.dataset import PURCHASE_ORDER_SCHEMA
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.bursts import PurchaseBursts
from tests.support import (
    get_final_plan,
    make_df,
    sale,
    make_sales_df,
    write_data_folder,
)

NUM_ROWS = 90_000


@pytest.fixture
def rows(spark, configure) -> DataFrame:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=12).select(
        key.alias("key"), xxhash64("id").alias("v")
    )


def largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes_df = (
        df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    return partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(rows, how):
    joined_df = lookup(rows, rows.groupBy("key").count(), "key", how)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    probes_df = spark.range(40).withColumn("key", col("id") % 2)
    assert largest_partition_fraction(salted_join(probes_df, rows, "key")) < 0.15


def test_salted_join_does_not_broadcast_when_input_size_is_underestimated(spark):
    exploded_df = spark.range(2).withColumn("key", explode(sequence(lit(1), lit(1000))))
    joined_df = salted_join(
        exploded_df, exploded_df.withColumnRenamed("id", "other"), "key"
    )
    assert "Broadcast" not in get_final_plan(joined_df)


def test_top_k_applies_group_limit_before_shuffle(rows):
    plan = get_final_plan(ranked_top_k(rows, ["v"], 2, per=["key"]))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_merge_does_not_shuffle_stored_rows(warehouse, rows):
    table = warehouse.keyed_table(
        "values", build_schema(key="long", v="long"), key=["key"]
    )
    for agg_func in (F.min, F.max):
        table.upsert(rows.groupBy("key").agg(agg_func("v").alias("v")))

    plan = get_final_plan(table.read(matching=rows))

    assert "Exchange" not in plan.split("FileScan parquet")[0]


def test_insert_missing_rejects_pairwise_comparison_on_partial_key(warehouse, rows):
    table = warehouse.keyed_table(
        "values", rows.schema, key=["key", "v"], match_on=["key"]
    )
    with pytest.raises(ValueError, match="pair by pair"):
        table.insert_missing(rows)


def test_burst_update_runtime_is_robust_to_customer_skew(spark):
    def time_update(customer_expr: str) -> float:
        bursts = PurchaseBursts(Warehouse.scratch(spark))
        event_time_expr = (
            "TIMESTAMP_NTZ '2024-07-01' + INTERVAL 1 SECOND * id AS event_time"
        )
        stored_df, incoming_df = (
            spark.range(start, 80_000, 2).selectExpr(
                f"{customer_expr} AS customer_id", event_time_expr
            )
            for start in (0, 1)
        )
        bursts.update(stored_df, "first")
        start_time = time.perf_counter()
        bursts.update(incoming_df, "second")
        return time.perf_counter() - start_time

    uniform_seconds = time_update("string(id)")
    skewed_seconds = time_update("'guest'")
    assert skewed_seconds < 3 * uniform_seconds


def test_identical_large_baskets_are_expanded_into_pairs_once(spark, tmp_path):
    sales = [
        sale(customer=f"C{n}", product=f"P{p}") for n in range(1000) for p in range(200)
    ]
    pairs_df = products_bought_together(
        spark, write_data_folder(tmp_path, raw_transactions=sales)
    )
    assert pairs_df.groupBy("baskets").count().collect() == [(1000, 200 * 199 // 2)]


def test_oversized_basket_is_not_expanded_into_pairs(spark, tmp_path):
    oversized_basket = [sale(product=f"P{n}") for n in range(100_000)]
    small_baskets = [
        sale(customer=name, product=product)
        for name in "xy"
        for product in ("P1", "P7")
    ]
    input_dir = write_data_folder(
        tmp_path, raw_transactions=oversized_basket + small_baskets
    )

    pairs_df = products_bought_together(spark, input_dir).select(
        "product_a", "product_b", "baskets"
    )

    assert pairs_df.collect() == [("P1", "P7", 3)]


def test_neighbour_counts_avoid_enumerating_edges_of_large_cliques(spark):
    first_df = spark.range(0, 200_000)
    second_df = spark.range(100_000, 350_000)
    cliques_df = first_df.select(lit(1), "id").union(second_df.select(lit(2), "id"))
    edge_schema = build_schema(node="long", neighbour="long", weight="long")
    edges_df = make_df(
        spark, [(0, 1, 1), (1, 0, 1), (0, 349_999, 1), (349_999, 0, 1)], edge_schema
    )

    counts_df = neighbour_counts(Graph(edges_df, cliques_df.toDF("clique", "node")))

    expected = {
        199_999: 99_999,
        200_000: 1,
        349_999: 100_000,
        249_999: 149_999,
        250_000: 1,
    }
    assert dict(counts_df.groupBy("neighbours").count().collect()) == expected


def test_reconciliation_scales_partition_count_with_input_size(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000, raising=False)
    stock_counts_df = spark.range(20_000).selectExpr(
        "string(id div 10) AS product_id",
        "DATE '2024-07-01' + int(id % 10) AS stock_date",
        "int(id % 10) AS on_hand",
    )

    discrepancies_df = stock_reconciliation(
        stock_counts_df, make_df(spark, [], PURCHASE_ORDER_SCHEMA), make_sales_df(spark)
    )

    assert discrepancies_df.groupBy("difference").count().collect() == [(1, 18_000)]
    assert largest_partition_fraction(discrepancies_df) < 0.1
