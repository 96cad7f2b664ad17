"""Test that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    rand,
    sequence,
    when,
)

from cartledger.sketches import customers, queries, redeliveries, summaries
from cartledger.sources.dataset import facts
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_catalog_df,
    inject_task_failure,
    listing,
    run_sql,
    sale,
    make_sales_df,
)

CATEGORIES_SQL = """SELECT product_id, first(category ORDER BY load_date DESC, category) AS category
    FROM raw_catalog WHERE price >= 0 GROUP BY 1"""


def rows_to_dict(rows) -> dict:
    return {tuple(key): value for *key, value in rows}


def replicate_sale(spark, row: tuple, column: str, first_id: int, last_id: int):
    """Return copies of a sale with sequential IDs in ``column``."""
    ids = sequence(lit(first_id), lit(last_id)).cast("array<string>")
    return make_sales_df(spark, row).withColumn(column, explode(ids)).repartition(8)


def test_customer_counts(spark, data_dir):
    query = f"""SELECT category, load_date, count(DISTINCT customer_id)
        FROM raw_transactions LEFT JOIN ({CATEGORIES_SQL}) USING (product_id)
        WHERE customer_id IS NOT NULL GROUP BY category, ROLLUP (load_date)"""
    exact_counts = rows_to_dict(run_sql(data_dir, query))

    estimates = rows_to_dict(
        queries.approx_category_customers(spark, data_dir).collect()
    )

    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - n) <= max(2, 0.05 * n) for key, n in exact_counts.items()
    )


def test_customer_counts_when_cardinality_exceeds_sketch_size(spark, warehouse):
    catalog_df = make_catalog_df(spark, listing())
    for day, first_id in [(DAY_1, 1), (DAY_2, 50_001)]:
        batch_df = replicate_sale(
            spark, sale(day=day), "customer_id", first_id, first_id + 99_999
        )
        customers.publish_customer_sketches(warehouse, batch_df, catalog_df, [day])

    estimates = rows_to_dict(customers.estimate_distinct_customers(warehouse).collect())

    exact_counts = {("K", DAY_1): 100_000, ("K", DAY_2): 100_000, ("K", None): 150_000}
    assert all(abs(estimates[key] - n) <= 0.05 * n for key, n in exact_counts.items())


def test_amount_quantiles(spark, data_dir):
    query = """SELECT load_date, list(amount ORDER BY amount)
        FROM (SELECT DISTINCT *, (quantity * price)::DOUBLE AS amount FROM raw_transactions)
        WHERE amount IS NOT NULL GROUP BY ROLLUP (load_date) HAVING count(*) > 0"""
    amounts = dict(run_sql(data_dir, query))

    rows = queries.approx_amount_quantiles(spark, data_dir).collect()

    assert {row.load_date: row.amounts for row in rows} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in rows:
        sorted_amounts = amounts[row.load_date]
        for name, quantile in summaries.QUANTILES.items():
            lower_rank = bisect_left(sorted_amounts, row[name])
            upper_rank = bisect_right(sorted_amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.001) * row.amounts + 1
            assert upper_rank >= (quantile - 0.001) * row.amounts - 1


def assert_heavy_hitters(estimates: dict, exact_counts: dict, row_count: int) -> None:
    assert {
        key for key, n in exact_counts.items() if n >= 0.001 * row_count
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0008 * row_count
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.0002 * row_count)


def test_heavy_hitters(spark, data_dir):
    rows = run_sql(data_dir, "SELECT product_id, customer_id FROM raw_transactions")
    ids = [
        pair for row in rows for pair in zip(["product", "customer"], row, strict=True)
    ]
    exact_counts = Counter(pair for pair in ids if pair[1] is not None)

    estimates = rows_to_dict(queries.approx_heavy_hitters(spark, data_dir).collect())

    assert_heavy_hitters(estimates, exact_counts, len(rows))


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    customer = when(row_id % 1000 == 0, "just in").when(row_id % 1300 == 1, "just out")
    df = spark.range(650_000, numPartitions=4).select(
        coalesce(customer, row_id.cast("string")).alias("customer_id"),
        when(row_id < 200_000, "hot").alias("product_id"),
    )
    exact_counts = Counter({("customer", "just in"): 650, ("product", "hot"): 200_000})

    assert_heavy_hitters(
        rows_to_dict(summaries.heavy_hitters(df).collect()), exact_counts, 650_000
    )


def test_redelivery_screening_has_no_false_negatives(spark, data_dir):
    query = """SELECT transaction_id, min(load_date) < max(load_date) FROM raw_transactions
        WHERE transaction_id IS NOT NULL GROUP BY 1
        HAVING max(load_date) = (SELECT max(load_date) FROM raw_transactions)"""
    seen_by_id = dict(run_sql(data_dir, query))

    screened = queries.screen_redeliveries(spark, data_dir).collect()

    assert sorted(row.transaction_id for row in screened) == sorted(seen_by_id)
    confusion_matrix = Counter(
        (seen_by_id[txn_id], maybe_seen) for txn_id, maybe_seen in screened
    )
    assert confusion_matrix.keys() <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= max(
        3, 0.01 * confusion_matrix[False, False]
    )


def test_bloom_filter_has_low_false_positive_rate(spark, warehouse):
    redeliveries.store_bloom_filter(
        warehouse, replicate_sale(spark, sale(), "transaction_id", 1, 90_000), DAY_2
    )

    batch_df = replicate_sale(spark, sale(day=DAY_2), "transaction_id", 80_001, 180_000)
    flagged_count = (
        redeliveries.probe_bloom_filter(warehouse, batch_df)
        .filter("maybe_seen")
        .count()
    )

    assert 10_000 <= flagged_count <= 10_090


@pytest.mark.parametrize(("added", "reads_all"), [(500, False), (5000, True)])
def test_bloom_filter_updates_incrementally_within_capacity(
    spark, warehouse, added, reads_all
):
    old_df = replicate_sale(spark, sale(), "transaction_id", 1, 1000)
    recent_df = replicate_sale(
        spark, sale(day=DAY_2), "transaction_id", 1001, 1000 + added
    )
    redeliveries.store_bloom_filter(warehouse, old_df, DAY_2)

    history_df = recent_df.union(
        old_df if reads_all else inject_task_failure(old_df, "transaction_id", "1")
    )
    redeliveries.store_bloom_filter(warehouse, history_df, DAY_3)

    batch_df = replicate_sale(spark, sale(day=DAY_3), "transaction_id", 1, 10_000)
    flagged_count = (
        redeliveries.probe_bloom_filter(warehouse, batch_df)
        .filter("maybe_seen")
        .count()
    )
    assert 1000 + added <= flagged_count <= 1010 + added


def test_audit_sample_draws_up_to_200_distinct_facts_per_batch(spark, data_dir):
    population = run_sql(data_dir, "SELECT DISTINCT * FROM raw_transactions")

    sample = [tuple(row) for row in queries.audit_sample(spark, data_dir).collect()]

    expected_sizes = {
        day: min(n, 200) for day, n in Counter(row[-1] for row in population).items()
    }
    assert Counter(row[-1] for row in sample) == expected_sizes
    assert len(set(sample).intersection(population)) == len(sample)


def test_audit_sample_is_unbiased_and_deterministic(spark, sample_dir):
    population_df = facts(spark, sample_dir)
    sample_df = summaries.audit_sample(population_df)
    predicates = [
        "quantity > 1",
        "price < 20",
        "product_id = 'P00000000'",
        "transaction_id < '4'",
    ]
    rate_exprs = [avg(expr(predicate).cast("int")) for predicate in predicates]

    sample_size = sample_df.count()
    expected_rates = population_df.agg(*rate_exprs).first()
    for observed, expected in zip(
        sample_df.agg(*rate_exprs).first(), expected_rates, strict=True
    ):
        assert abs(observed - expected) <= 5 * math.sqrt(
            expected * (1 - expected) / sample_size
        )
    assert_same_rows(summaries.audit_sample(population_df.orderBy(rand(0))), sample_df)
