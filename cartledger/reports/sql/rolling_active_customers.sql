-- New customers, and distinct ones over 1, 7 and 28 days, for every day of sales.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (SELECT DISTINCT customer_id, event_time::DATE AS sale_date FROM purchases),
dated AS (SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_day FROM visits)
SELECT d.sale_date,
    count(DISTINCT customer_id) FILTER (first_day = d.sale_date) AS new_customers,
    count(DISTINCT customer_id) FILTER (v.sale_date = d.sale_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (v.sale_date > d.sale_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM (SELECT DISTINCT sale_date FROM visits) d
JOIN dated v ON v.sale_date BETWEEN d.sale_date - 27 AND d.sale_date
GROUP BY d.sale_date
