"""Tests that evaluate the models on holdout data and against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from cartledger.functions.clock import sale_date
from cartledger.functions.money import revenue
from cartledger.models import queries
from cartledger.models.anomalies import unusual_transaction_scores
from cartledger.models.categories import predict_categories
from cartledger.models.demand import forecast_category_demand, report_error
from cartledger.models.holdout import holdout_cutoff
from cartledger.models.late_sales import outstanding_sales
from cartledger.models.lifetime_value import customer_lifetime_value
from cartledger.models.recommendations import PRIOR_COOCCURRENCES, recommend_products
from cartledger.models.repeat_purchase import predict_repeat_purchases, report_metrics
from cartledger.models.segments import customer_segments
from cartledger.sources.dataset import facts
from tests.support import (
    DAY_1,
    assert_same_rows,
    make_catalog_df,
    listing,
    run_sql,
    sale,
    make_sales_df,
    collect_with_shuffle_count,
)

PURCHASES_SQL = """(SELECT DISTINCT *,
        event_time::DATE - ((SELECT max(load_date) FROM raw_transactions) - 28) AS day
    FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL)"""

MODELS = [
    queries.customer_segments,
    queries.repeat_purchase_model,
    queries.product_recommendations,
    queries.predict_missing_categories,
    queries.category_demand_forecast,
    queries.outstanding_sales,
    queries.customer_lifetime_value,
    queries.unusual_transaction_scores,
]


def noon_on_day(day_offset: float) -> datetime:
    """Return noon on ``DAY_1`` shifted by ``day_offset`` days."""
    return datetime(2024, 7, 5, 12) + timedelta(days=day_offset)


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def min_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_cases_and_empty_input(spark, odd_dir, empty_dir, model):
    values = [value for row in model(spark, odd_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert model(spark, empty_dir).isEmpty()


def test_segments_have_near_optimal_kmeans_cost(spark, sample_dir):
    rfm_query = f"""SELECT customer_id, greatest(28 - max(day), 0), count(DISTINCT event_time),
        sum(quantity * price)::DOUBLE FROM {PURCHASES_SQL} WHERE price > 0 GROUP BY 1"""

    rows = queries.customer_segments(spark, sample_dir).collect()

    assert_same_rows([row[:4] for row in rows], run_sql(sample_dir, rfm_query))
    log_rfm = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 1.15 * min_kmeans_cost(points)


@pytest.mark.parametrize(
    "prices", [[5], [1, 2, 3], [10, 10.01, 10.02, 10.03, 10.04, 9_000_000]]
)
def test_segment_count_matches_distinct_points_up_to_k(spark, prices):
    rows = [
        sale(customer=f"C{n}", price=price)
        for n, price in enumerate(prices + prices[:1] * 50)
    ]

    segment_rows = customer_segments(make_sales_df(spark, *rows), starts=1).collect()

    assert {row.segment for row in segment_rows} == set(range(min(len(prices), 5)))
    assert len({(row.spend, row.segment) for row in segment_rows}) == len(prices)


def test_segments_are_independent_of_partitioning(spark, sample_dir, configure):
    expected = queries.customer_segments(spark, sample_dir).collect()
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(queries.customer_segments(spark, sample_dir), expected)


def test_repeat_purchase_model_is_calibrated_and_matches_recency_baseline(
    spark, sample_dir
):
    query = f"""SELECT customer_id, bool_or(day BETWEEN 0 AND 27), max(day) FILTER (day < 0)
        FROM {PURCHASES_SQL} GROUP BY 1 HAVING min(day) < 0 ORDER BY 1"""
    customer_ids, labels, last_purchase_days = zip(
        *run_sql(sample_dir, query), strict=True
    )

    predictions_df = queries.repeat_purchase_model(spark, sample_dir)

    *ids_and_labels, probabilities = zip(*sorted(predictions_df.collect()), strict=True)
    auc = area_under_roc(probabilities, labels)
    assert ids_and_labels == [customer_ids, labels]
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.03
    assert auc >= area_under_roc(last_purchase_days, labels) - 0.01
    assert report_metrics(predictions_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_repeat_purchase_probability_has_no_label_leakage(spark):
    rng = random.Random(3)
    rows = [
        sale(customer=f"C{n % 60}", at=noon_on_day(rng.randint(-90, 20)))
        for n in range(240)
    ]
    rows.append(sale(customer="me", at=noon_on_day(-9)))

    def predict(*extra_rows):
        predictions_df = predict_repeat_purchases(
            make_sales_df(spark, *rows, *extra_rows), DAY_1
        )
        return predictions_df.filter("customer_id = 'me'").first()

    without_repeat = predict()
    with_repeat = predict(sale(customer="me", at=noon_on_day(0)))

    assert (without_repeat.bought_again, with_repeat.bought_again) == (False, True)
    assert with_repeat.probability == pytest.approx(
        without_repeat.probability, abs=1e-9
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = f"SELECT customer_id, product_id, day FROM {PURCHASES_SQL} WHERE product_id NOTNULL"
    for customer, product, day_offset in run_sql(sample_dir, query):
        (train if day_offset < 0 else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    top_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, sample_dir).collect()):
        recommendations[row.customer_id].append(row)

    assert recommendations.keys() == train.keys()
    hits = Counter()
    for customer, rows in recommendations.items():
        _, ranks, products, scores = zip(*rows, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len((set(products) - train[customer]) & buyer_counts.keys()) == 10
        baseline = [
            p
            for p in top_products[: len(train[customer]) + 10]
            if p not in train[customer]
        ][:10]
        hits["model"] += not holdout[customer].isdisjoint(products)
        hits["best sellers"] += not holdout[customer].isdisjoint(baseline)
    assert hits["model"] > hits["best sellers"]


def test_recommends_all_unpurchased_products_when_fewer_than_k_remain(spark):
    rows = [sale(customer="collector", product=f"P{n:02}") for n in range(30)]
    rows += [sale(customer="other", product=product) for product in ("X", "Y")]

    recommendations = recommend_products(
        make_sales_df(spark, *rows), chunk_rows=7
    ).collect()

    assert sorted(
        row.product_id for row in recommendations if row.customer_id == "collector"
    ) == ["X", "Y"]
    assert sum(row.customer_id == "other" for row in recommendations) == 10


@pytest.mark.parametrize("chunk_rows", [2, 7, 10**9])
def test_recommendations_use_all_rules_regardless_of_chunk_size(spark, chunk_rows):
    rng = random.Random(9)
    products = [f"P{n:02}" for n in range(70)]
    histories = {
        f"C{n}": rng.sample(products, 60 if n == 0 else n % 9 + 1) for n in range(50)
    }
    cooccurrences = defaultdict(Counter)
    for history in histories.values():
        for i, product in enumerate(history):
            cooccurrences[product].update(
                history[max(i - 5, 0) : i] + history[i + 1 : i + 6]
            )
    buyer_counts = Counter(p for history in histories.values() for p in history)
    expected = []
    for customer, history in histories.items():
        scores = {
            product: n / (buyer_counts.total() + 1) - 1
            for product, n in buyer_counts.items()
        }
        for product, n, total in (
            (*s, cooccurrences[p].total())
            for p in history
            for s in cooccurrences[p].items()
        ):
            scores[product] = max(scores[product], n / (total + PRIOR_COOCCURRENCES))
        ranked_products = sorted(
            scores.keys() - history, key=lambda product: (-scores[product], product)
        )
        expected += [
            (customer, i, p, scores[p])
            for i, p in enumerate(ranked_products[:4], start=1)
        ]
    rows = [
        sale("T", c, p, at=noon_on_day(n))
        for c, purchases in histories.items()
        for n, p in enumerate(purchases)
    ]

    recommendations_df = recommend_products(
        make_sales_df(spark, *rows), k=4, chunk_rows=chunk_rows
    )

    assert_same_rows(recommendations_df, expected)


def test_recommendations_fall_back_to_popularity_without_cooccurrences(spark):
    rows = [sale(customer="lone", product="A"), sale(product="B"), sale(product="C")]

    recommendations_df = recommend_products(make_sales_df(spark, *rows))

    expected = [("lone", 1, "B", -0.75), ("lone", 2, "C", -0.75), ("C", 1, "A", -0.75)]
    assert_same_rows(recommendations_df, expected)


def test_recommendations_shuffle_few_rows_per_purchase(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    rows = [
        sale("T", f"C{n}", f"P{p}")
        for n in range(300)
        for p in rng.sample(range(200), 12)
    ]

    recommendations, shuffled_row_count = collect_with_shuffle_count(
        lambda: recommend_products(make_sales_df(spark, *rows))
    )

    assert len(recommendations) == 3000
    assert shuffled_row_count < 40 * len(rows)


def test_category_predictions_meet_accuracy_threshold(spark, sample_dir):
    rows = queries.predict_missing_categories(spark, sample_dir).collect()

    labeled_rows = [row for row in rows if row.known_category is not None]
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in labeled_rows
    }
    assert (
        np.mean([row.predicted_category == row.known_category for row in labeled_rows])
        >= 0.8
    )


@pytest.mark.parametrize(
    ("known", "predicted"),
    [(["A"], [None]), (["A", "B"], ["B", "A"]), (["A", None], [None, "A"])],
)
def test_category_predictions_have_no_label_leakage(spark, known, predicted):
    rows = [listing(f"P{n}", f"word{n}", category) for n, category in enumerate(known)]
    prediction_rows = sorted(
        predict_categories(make_catalog_df(spark, *rows)).collect()
    )
    assert [row.predicted_category for row in prediction_rows] == predicted


def test_forecast_error_is_comparable_to_seasonal_naive_baseline(spark, sample_dir):
    query = """SELECT category, event_time::DATE, sum(quantity)
        FROM (SELECT DISTINCT * FROM raw_transactions WHERE quantity > 0) LEFT JOIN (
            SELECT product_id, first(category ORDER BY load_date DESC, category) AS category
            FROM raw_catalog WHERE price >= 0 GROUP BY 1
        ) USING (product_id) GROUP BY ALL"""
    units_sold = Counter(
        {(category, day): n for category, day, n in run_sql(sample_dir, query)}
    )

    forecast_df = queries.category_demand_forecast(spark, sample_dir)

    rows = forecast_df.collect()
    cutoff = min(row.sale_date for row in rows)
    model_error = naive_error = 0
    for category, day, actual, predicted in rows:
        assert actual == units_sold[category, day] and predicted >= 0
        baseline_date = cutoff + timedelta(days=(day - cutoff).days % 7 - 7)
        model_error += abs(actual - predicted)
        naive_error += abs(actual - units_sold[category, baseline_date])
    assert model_error <= 1.2 * naive_error
    assert report_error(forecast_df).absolute_error == pytest.approx(model_error)


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark):
    train_rows = [
        sale(quantity=30 if n % 7 == 2 else 10, at=noon_on_day(n))
        for n in range(-56, 0)
    ]
    sales_df = make_sales_df(
        spark,
        *train_rows,
        sale(quantity=5000, at=noon_on_day(-3)),
        sale(quantity=999, at=noon_on_day(0)),
    )

    forecast_rows = sorted(
        forecast_category_demand(sales_df, make_catalog_df(spark), DAY_1).collect()
    )

    assert [row.actual_units for row in forecast_rows] == [999] + [0] * 27
    assert [row.forecast_units for row in forecast_rows] == [
        10,
        10,
        30,
        10,
        10,
        10,
        10,
    ] * 4


def test_forecast_uses_full_history(spark):
    # The third day of the weekly cycle has sales only in the oldest weeks.
    rows = [
        sale(quantity=10, at=noon_on_day(n))
        for n in range(-399, 0)
        if n % 7 != 2 or n < -300
    ]
    forecast_df = forecast_category_demand(
        make_sales_df(spark, *rows), make_catalog_df(spark), DAY_1
    )
    assert {row.forecast_units for row in forecast_df.collect()} == {10}


@pytest.mark.parametrize("sent_again", [False, True])
def test_outstanding_sales_extrapolate_stable_delay_distribution(spark, sent_again):
    # Of every 13 sales, 10 arrive on time, 2 are one batch late and 1 is three batches late.
    rows = [
        sale(
            f"T{due_day}-{n}" if n else None,
            at=noon_on_day(due_day),
            day=noon_on_day(due_day + delay).date(),
        )
        for due_day in range(5)
        for n, delay in enumerate([0] * 10 + [1, 1, 3])
        if due_day + delay < 5
    ]
    if sent_again:
        corrected_sale = sale(
            "T3-1", quantity=2, at=noon_on_day(3), day=noon_on_day(4).date()
        )
        rows += [
            corrected_sale,
            *((*row[:-1], noon_on_day(4).date()) for row in rows[:20]),
        ]
    expected = [(13, 0.0), (13, 0.0), (12, 1.0), (12, 1.0), (10, 3.0)]

    outstanding_df = outstanding_sales(make_sales_df(spark, *rows))

    assert_same_rows(
        outstanding_df.select("due_date", "arrived_facts", "outstanding_facts"),
        [
            (noon_on_day(due_day).date(), *counts)
            for due_day, counts in enumerate(expected)
        ],
    )


def test_outstanding_sales_predict_late_arrivals(spark, sample_dir):
    cutoff = date(2025, 5, 5)
    fallback_key = "(customer_id, product_id, quantity, price, event_time)::TEXT"
    query = f"""SELECT count(*) FROM (
        SELECT 1 FROM raw_transactions GROUP BY coalesce(transaction_id, {fallback_key})
        HAVING min(load_date) > '{cutoff}' AND min(event_time)::DATE <= '{cutoff}')"""
    [(late_arrival_count,)] = run_sql(sample_dir, query)

    arrived_df = facts(spark, sample_dir).filter(col("load_date") <= cutoff)
    predicted = outstanding_sales(arrived_df).agg(F.sum("outstanding_facts")).first()

    assert predicted[0] == pytest.approx(late_arrival_count, rel=0.25)


def test_lifetime_value_predicts_visits_for_next_four_weeks(spark, sample_dir):
    query = f"""SELECT customer_id, count(DISTINCT day) FROM {PURCHASES_SQL}
        WHERE price > 0 AND day BETWEEN 0 AND 27 GROUP BY 1"""
    visits_by_customer = Counter(dict(run_sql(sample_dir, query)))
    [(cutoff,)] = run_sql(
        sample_dir, "SELECT max(load_date) - 28 FROM raw_transactions"
    )

    rows = customer_lifetime_value(
        facts(spark, sample_dir), cutoff, horizon_days=28
    ).collect()

    predicted = [row.expected_visits for row in rows]
    actual = [visits_by_customer[row.customer_id] for row in rows]
    assert sum(predicted) == pytest.approx(sum(actual), rel=0.25)
    assert area_under_roc(predicted, [n > 0 for n in actual]) >= 0.7


def test_lifetime_value_predicts_spend_for_next_four_weeks(spark, sample_dir):
    # Exclude outliers: a few 100x typos would dominate both the training and holdout periods.
    sales_df = facts(spark, sample_dir).filter(
        "quantity * price BETWEEN 0.01 AND 2000 AND price > 0"
    )
    cutoff = holdout_cutoff(sales_df)
    holdout_df = sales_df.filter(datediff(sale_date(), lit(cutoff)).between(0, 27))
    spend_by_customer = Counter(
        dict(holdout_df.groupBy("customer_id").agg(revenue().cast("double")).collect())
    )

    four_week_rows, lifetime_rows = (
        customer_lifetime_value(sales_df, cutoff, *horizon_args).collect()
        for horizon_args in ([28], [])
    )

    predicted, actual = zip(
        *(
            (row.remaining_spend, spend_by_customer[row.customer_id])
            for row in four_week_rows
        )
    )
    assert sum(predicted) == pytest.approx(sum(actual), rel=0.2)
    assert (
        np.abs(np.subtract(predicted, actual)).sum()
        < np.abs(actual - np.mean(actual)).sum()
    )
    assert sum(predicted) < sum(row.remaining_spend for row in lifetime_rows) < math.inf


def test_lifetime_value_is_robust_to_quantity_and_price_outliers(spark):
    last_sales = {
        "careful": (2, 10),
        "price typo": (2, 1000),
        "quantity typo": (200, 10),
    }
    rows = [
        sale(
            "T", customer, "P", *(last_sale if n == -1 else (2, 10)), at=noon_on_day(n)
        )
        for customer, last_sale in last_sales.items()
        for n in range(-5, 0)
    ]
    rows.append(sale("T", "without product", None, 2, 10, at=noon_on_day(-1)))

    clv_rows = sorted(
        customer_lifetime_value(make_sales_df(spark, *rows), DAY_1).collect()
    )

    assert [row.past_spend for row in clv_rows] == [100, 2080, 2080, 20]
    assert [row.spend_per_visit for row in clv_rows] == [20] * 4


def test_churned_customer_has_lower_lifetime_value_than_active_customer(spark):
    rows = [
        sale(customer=f"loyal{c}", at=noon_on_day(n))
        for c in range(9)
        for n in range(-200, 0, 5)
    ]
    rows += [
        sale(customer=f"gone{c}", at=noon_on_day(n))
        for c in range(9)
        for n in range(-200, -150, 5)
    ]

    clv_df = customer_lifetime_value(make_sales_df(spark, *rows), date(2024, 7, 5))

    churned, active = sorted(clv_df.filter(col("customer_id").endswith("0")).collect())
    assert churned.active_probability < 0.05 and active.active_probability > 0.9
    assert churned.remaining_spend < active.remaining_spend / 20


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(4)
    normal_sales = [
        sale(f"T{n}", f"C{n % 20}", f"P{n % 7}", rng.randint(1, 3), rng.uniform(9, 11))
        for n in range(400)
    ]
    anomalies = [
        sale("dear", "C1", "P1", price=1000),
        sale("bulk", "new", "P2", quantity=300),
        sale("below list", "C3", "rare", price=10),
    ]
    catalog_df = make_catalog_df(spark, listing("rare", price=400))

    scored_df = unusual_transaction_scores(
        make_sales_df(spark, *normal_sales, *anomalies), catalog_df
    )

    top_rows = (
        scored_df.orderBy(desc("score")).select("transaction_id", "reason").head(3)
    )
    assert dict(top_rows) == {
        "dear": "price",
        "bulk": "quantity",
        "below list": "price",
    }
    assert scored_df.count() == 403
