-- Revenue per master category, counting a fact once per master row.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0)
SELECT l.category, coalesce(sum(f.quantity * f.price), 0)::DOUBLE AS revenue
FROM listings l LEFT JOIN facts f USING (product_id)
GROUP BY l.category
