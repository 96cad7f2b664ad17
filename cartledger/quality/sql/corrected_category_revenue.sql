-- Revenue per current category, without superseded versions and suspected double charges.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
sales AS (
    SELECT DISTINCT * EXCLUDE (load_date) FROM facts WHERE transaction_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (load_date) FROM facts WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY load_date DESC, event_time DESC, quantity DESC, price DESC, customer_id DESC,
            product_id DESC
    ) = 1
),
doubles AS (
    SELECT * FROM sales WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND price > 0
    QUALIFY lag(event_time) OVER (
        PARTITION BY customer_id, product_id, quantity, price ORDER BY event_time, transaction_id
    ) >= event_time - INTERVAL 60 SECOND
),
amounts AS (
    SELECT product_id, quantity * price AS delivered FROM facts
    UNION ALL BY NAME SELECT product_id, quantity * price AS kept FROM sales
    UNION ALL BY NAME SELECT product_id, quantity * price AS doubled FROM doubles
),
categories AS (
    SELECT product_id, first(category ORDER BY load_date DESC, category) AS category
    FROM raw_catalog WHERE price >= 0 GROUP BY product_id
),
totals AS (
    SELECT category, coalesce(sum(delivered), 0) AS delivered, coalesce(sum(kept), 0) AS kept,
        coalesce(sum(doubled), 0) AS doubled
    FROM amounts LEFT JOIN categories USING (product_id) GROUP BY category
)
SELECT category, delivered::DOUBLE AS fact_revenue, (delivered - kept)::DOUBLE AS superseded_revenue,
    doubled::DOUBLE AS double_charged_revenue, (kept - doubled)::DOUBLE AS corrected_revenue
FROM totals
