-- Each category's revenue per day, per trailing week and per week before that.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
categories AS (
    SELECT product_id, category FROM raw_catalog
    WHERE price >= 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY load_date DESC, category NULLS LAST) = 1
),
daily AS (
    SELECT category, event_time::DATE AS sale_date, coalesce(sum(quantity * price), 0) AS earned
    FROM facts LEFT JOIN categories USING (product_id) WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT d.category, d.sale_date, d.earned::DOUBLE AS revenue,
    (sum(e.earned) FILTER (d.sale_date - e.sale_date < 7))::DOUBLE AS week_revenue,
    coalesce(sum(e.earned) FILTER (d.sale_date - e.sale_date >= 7), 0)::DOUBLE AS prior_week_revenue,
    CASE WHEN prior_week_revenue > 0 THEN week_revenue / prior_week_revenue END AS week_ratio
FROM daily d JOIN daily e
    ON e.category IS NOT DISTINCT FROM d.category AND d.sale_date - e.sale_date BETWEEN 0 AND 13
GROUP BY d.category, d.sale_date, d.earned
