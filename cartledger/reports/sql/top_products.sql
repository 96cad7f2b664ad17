-- The two master products with the most revenue, counting a fact once per master row.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0)
SELECT l.product_id, coalesce(sum(f.quantity * f.price), 0)::DOUBLE AS sales_volume
FROM listings l LEFT JOIN facts f ON f.product_id = l.product_id
GROUP BY l.product_id
ORDER BY coalesce(sum(f.quantity * f.price), 0) DESC, l.product_id NULLS LAST
LIMIT 2
