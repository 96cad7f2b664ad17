-- Facts priced above three times, or below a third of, their product's median.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions)
SELECT *, median((price * 100)::BIGINT) OVER product / 100 AS median_price,
    price = max(price) OVER (PARTITION BY product_id, load_date) AS highest_in_batch
FROM facts WHERE price > 0 AND product_id IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5 AND (
    price * 100 > 3 * median((price * 100)::BIGINT) OVER product
    OR price * 300 < median((price * 100)::BIGINT) OVER product)
