-- The gaps between each returning customer's purchase days.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (SELECT DISTINCT customer_id, event_time::DATE AS sale_date FROM purchases),
gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM visits
),
customers AS (
    SELECT customer_id, count(*)::INT AS purchase_days, median(gap::DOUBLE) AS median_gap,
        max(gap)::INT AS longest_gap,
        ((SELECT max(load_date) FROM raw_transactions) - max(sale_date))::INT AS days_since_last
    FROM gaps GROUP BY customer_id HAVING count(*) >= 2
)
SELECT *, days_since_last > longest_gap AS overdue FROM customers
