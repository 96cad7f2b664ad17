-- Products grouped by chains of strong co-purchase links.
WITH RECURSIVE items AS (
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
),
strong AS (
    SELECT product_a, product_b
    FROM pairs p JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
    WHERE 10 * p.baskets >= greatest(a.baskets, b.baskets)
),
links AS (SELECT product_a, product_b FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached (product_id, other) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT product_id, product_b FROM reached JOIN links ON product_a = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
