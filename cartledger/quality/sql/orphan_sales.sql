-- Sales whose product is missing from their batch's master, with the reason.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
orphans AS (
    SELECT load_date, product_id, count(*) AS fact_rows,
        coalesce(sum(quantity * price), 0)::DOUBLE AS revenue
    FROM facts ANTI JOIN (FROM raw_catalog WHERE price >= 0) USING (load_date, product_id)
    GROUP BY ALL
)
SELECT load_date, product_id,
    CASE WHEN product_id IS NULL THEN 'no_product_id'
        WHEN NOT EXISTS (FROM raw_catalog c WHERE c.product_id = o.product_id) THEN 'never_listed'
        WHEN NOT EXISTS (FROM raw_catalog c WHERE c.load_date = o.load_date) THEN 'no_catalog'
        WHEN EXISTS (
            FROM raw_catalog c WHERE c.product_id = o.product_id AND c.load_date = o.load_date
        ) THEN 'price_dropped'
        ELSE 'not_in_batch' END AS reason,
    fact_rows, revenue
FROM orphans o
