-- The three headline reports for each batch alone.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
sales AS (
    SELECT load_date, product_id, l.category, f.quantity * f.price AS amount
    FROM listings l LEFT JOIN facts f USING (product_id, load_date)
)
SELECT load_date, 'top_products' AS report, product_id AS group_key, revenue::DOUBLE AS measure
FROM (SELECT load_date, product_id, coalesce(sum(amount), 0) AS revenue FROM sales GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY revenue DESC, product_id NULLS LAST) <= 2
UNION ALL
SELECT load_date, 'revenue_by_category', category, coalesce(sum(amount), 0)::DOUBLE
FROM sales GROUP BY load_date, category
UNION ALL
SELECT load_date, 'average_order_value', customer_id,
    coalesce(sum(quantity * price), 0)::DOUBLE / nullif(count(transaction_id), 0)
FROM facts GROUP BY load_date, customer_id
