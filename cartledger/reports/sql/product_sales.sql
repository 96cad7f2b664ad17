-- Lifetime totals of every listed product.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listed AS (SELECT DISTINCT product_id FROM raw_catalog WHERE price >= 0 AND product_id IS NOT NULL)
SELECT product_id, count(load_date) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(sum(quantity * price), 0)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS customers, max(event_time) AS last_event
FROM listed LEFT JOIN facts USING (product_id)
GROUP BY product_id
