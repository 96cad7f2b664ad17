-- Facts, customers and revenue by category and month, each way and overall.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
categories AS (
    SELECT product_id, category FROM raw_catalog
    WHERE price >= 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY load_date DESC, category NULLS LAST) = 1
),
sales AS (
    SELECT *, date_trunc('month', event_time)::DATE AS sale_month
    FROM facts LEFT JOIN categories USING (product_id)
)
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, sale_month) + 1] AS breakdown,
    category, sale_month, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity * price), 0)::DOUBLE AS revenue
FROM sales GROUP BY CUBE (category, sale_month) HAVING count(*) > 0
