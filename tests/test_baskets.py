"""Test market basket analyses against brute-force references across basket size thresholds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartledger.operators import centrality
from cartledger.operators.baskets import Baskets, build_baskets
from cartledger.operators.frequent import FrequentItemsets
from cartledger.reports import baskets as reports
from cartledger.reports import queries
from tests.support import (
    assert_same_rows,
    run_sql,
    sale,
    make_sales_df,
    collect_with_shuffle_count,
)


def generate_baskets() -> list[list[str]]:
    rng = random.Random(2)
    products = [f"P{number:02}" for number in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    small_baskets = [
        rng.choices(products, weights, k=rng.randint(1, 5)) for _ in range(120)
    ]
    large_baskets = [rng.sample(products, 14) for _ in range(5)]
    bundles = [products[-5:], products[-6:], products[-15:]]
    all_baskets = [
        *small_baskets,
        *large_baskets,
        *bundles,
        bundles[-1],
        ["alone"],
        ["x", "y"],
    ]
    return [sorted(set(basket)) for basket in all_baskets]


SYNTHETIC_BASKETS = generate_baskets()


@pytest.fixture(
    scope="module", params=[100, 12, 0], ids=["all small", "mixed", "all large"]
)
def baskets(spark, request) -> Baskets:
    rows = [
        sale(customer=f"C{n}", product=p)
        for n, basket in enumerate(SYNTHETIC_BASKETS)
        for p in basket
    ]
    return build_baskets(make_sales_df(spark, *rows, *rows), small_lines=request.param)


def read_baskets(data_dir: str) -> list[list[str]]:
    sql = """SELECT list(DISTINCT product_id) FROM raw_transactions
        WHERE quantity > 0 AND COLUMNS('customer_id|product_id|event_time') IS NOT NULL
        GROUP BY customer_id, event_time"""
    return [sorted(products) for (products,) in run_sql(data_dir, sql)]


def expected_frequent_itemsets(
    basket_items: list[list[str]], min_baskets: int
) -> list[tuple]:
    basket_ids_by_product = defaultdict(set)
    for basket_id, basket in enumerate(basket_items):
        for product in basket:
            basket_ids_by_product[product].add(basket_id)
    itemsets = [
        ([product], basket_ids) for product, basket_ids in basket_ids_by_product.items()
    ]
    for items, basket_ids in itemsets:
        for product, product_basket_ids in basket_ids_by_product.items():
            if (
                product > items[-1]
                and len(basket_ids & product_basket_ids) >= min_baskets
            ):
                itemsets.append(([*items, product], basket_ids & product_basket_ids))
    return [
        (items, len(items), len(basket_ids))
        for items, basket_ids in itemsets
        if len(items) > 1
    ]


def expected_pagerank(basket_items: list[list[str]]) -> list[tuple]:
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(basket, 2)
    )
    node_index = {
        product: i
        for i, product in enumerate({p for pair in pair_counts for p in pair})
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for (a, b), count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = count
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(num_nodes, 0.15) / num_nodes)
    return list(
        zip(
            node_index, (weights > 0).sum(axis=0).tolist(), scores.tolist(), strict=True
        )
    )


def test_pair_confidence_and_lift_match_reference(baskets):
    basket_counts = Counter(
        product for basket in SYNTHETIC_BASKETS for product in basket
    )
    pairs = [
        (*items, n)
        for items, size, n in expected_frequent_itemsets(SYNTHETIC_BASKETS, 3)
        if size == 2
    ]
    expected = [
        (
            a,
            b,
            n,
            n / basket_counts[a],
            n / basket_counts[b],
            n * len(SYNTHETIC_BASKETS) / basket_counts[a] / basket_counts[b],
        )
        for a, b, n in pairs
    ]
    assert_same_rows(reports.products_bought_together(baskets), expected)


def test_pairs_meet_min_confidence_in_both_directions(baskets):
    basket_counts = Counter(
        product for basket in SYNTHETIC_BASKETS for product in basket
    )
    expected = [
        (*items, n)
        for items, size, n in expected_frequent_itemsets(SYNTHETIC_BASKETS, 2)
        if size == 2 and n * 100 >= 30 * max(map(basket_counts.get, items))
    ]
    pairs_df = FrequentItemsets(baskets, min_baskets=2, min_percent=30).pairs()
    assert_same_rows(pairs_df.select("product_a", "product_b", "baskets"), expected)


def test_finds_frequent_itemsets_of_all_sizes(baskets):
    expected = expected_frequent_itemsets(SYNTHETIC_BASKETS, 3)
    assert max(size for _, size, _ in expected) >= 4
    assert_same_rows(reports.frequent_product_sets(baskets, min_baskets=3), expected)


def test_centrality_matches_exact_pagerank(baskets, monkeypatch):
    monkeypatch.setattr(centrality, "EDGES_PER_SALT", 5)
    assert_same_rows(
        reports.product_centrality(baskets), expected_pagerank(SYNTHETIC_BASKETS)
    )


def test_frequent_itemsets_query_matches_reference(spark, data_dir):
    expected = expected_frequent_itemsets(read_baskets(data_dir), 10)
    assert_same_rows(queries.frequent_product_sets(spark, data_dir), expected)


def test_centrality_query_matches_reference(spark, data_dir):
    expected = expected_pagerank(read_baskets(data_dir))
    assert_same_rows(queries.product_centrality(spark, data_dir), expected)


def test_pagerank_shuffles_edges_once_plus_bounded_rows_per_node(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs_df = spark.range(90_000, numPartitions=2)
    edges_df = pairs_df.selectExpr(
        "id div 300 AS node", "id % 300 AS neighbour", "1 AS weight"
    )
    graph = centrality.Graph(edges_df.filter("node != neighbour"))

    # This tolerance stops the solver after its first iteration.
    scores, shuffled_row_count = collect_with_shuffle_count(
        lambda: centrality.pagerank(graph, tolerance=1)
    )

    assert len(scores) == 300
    assert shuffled_row_count < 300 * 299 + 300 * 50
