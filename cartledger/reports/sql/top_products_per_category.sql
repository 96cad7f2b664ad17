-- The two best sellers of each month and category.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
categories AS (
    SELECT product_id, category FROM raw_catalog
    WHERE price >= 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY load_date DESC, category NULLS LAST) = 1
),
monthly AS (
    SELECT date_trunc('month', event_time)::DATE AS sale_month, category, product_id,
        coalesce(sum(quantity * price), 0) AS earned
    FROM facts LEFT JOIN categories USING (product_id)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT sale_month, category,
    row_number() OVER (PARTITION BY sale_month, category ORDER BY earned DESC, product_id)::INT AS place,
    product_id, earned::DOUBLE AS revenue
FROM monthly QUALIFY place <= 2
