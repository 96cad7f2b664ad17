-- Pairs of products that share at least three baskets, with confidence and lift.
WITH items AS (
    SELECT DISTINCT customer_id, event_time, product_id FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND event_time IS NOT NULL
),
products AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b USING (customer_id, event_time)
    WHERE a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT product_a, product_b, p.baskets,
    p.baskets / a.baskets AS confidence_ab, p.baskets / b.baskets AS confidence_ba,
    p.baskets * (SELECT count(DISTINCT (customer_id, event_time)) FROM items)
        / (a.baskets * b.baskets) AS lift
FROM pairs p JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
