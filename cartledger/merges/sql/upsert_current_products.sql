-- Each product's last winning catalog row, repriced from that batch.
WITH winners AS (
    SELECT * FROM raw_catalog
    WHERE price >= 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, load_date
        ORDER BY price DESC, product_name NULLS LAST, category NULLS LAST) = 1
)
SELECT product_id, product_name, category,
    coalesce((
        SELECT max(t.price) FROM raw_transactions t
        WHERE t.product_id = w.product_id AND t.load_date = w.load_date AND t.price > 0
    ), price) AS price,
    min(load_date) OVER product AS first_load_date, load_date AS last_load_date
FROM winners w
WINDOW product AS (PARTITION BY product_id)
QUALIFY load_date = max(load_date) OVER product
