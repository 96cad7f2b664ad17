-- Control totals of both curated tables after a complete backfill.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
master AS (
    SELECT product_id, product_name, category,
        coalesce((
            SELECT max(t.price) FROM raw_transactions t
            WHERE t.product_id = l.product_id AND t.load_date = l.load_date AND t.price > 0
        ), price) AS price,
        load_date
    FROM listings l
)
SELECT load_date, coalesce(fact_rows, 0) AS fact_rows, coalesce(revenue, 0)::DOUBLE AS revenue,
    coalesce(master_rows, 0) AS master_rows, coalesce(price_total, 0)::DOUBLE AS price_total
FROM (SELECT load_date, count(*) AS fact_rows, sum(quantity * price) AS revenue FROM facts GROUP BY 1)
FULL JOIN (SELECT load_date, count(*) AS master_rows, sum(price) AS price_total FROM master GROUP BY 1)
    USING (load_date)
