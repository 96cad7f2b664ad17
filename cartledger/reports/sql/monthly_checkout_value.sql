-- The number, mean and median value of first and of repeat checkouts per month.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (
    SELECT event_time, coalesce(sum(quantity * price), 0) AS worth,
        event_time = min(event_time) OVER (PARTITION BY customer_id) AS is_first
    FROM purchases GROUP BY customer_id, event_time
)
SELECT date_trunc('month', event_time)::DATE AS sale_month, is_first, count(*) AS checkouts,
    sum(worth)::DOUBLE / count(*) AS mean_value, median(worth::DOUBLE) AS median_value
FROM visits GROUP BY ALL
