-- Runs of a customer's purchases with no pause above half an hour.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
        > INTERVAL 30 MINUTE AS after_pause
    FROM purchases
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(DISTINCT event_time) AS checkouts, count(*) AS purchases,
    coalesce(sum(quantity * price), 0)::DOUBLE AS revenue
FROM numbered GROUP BY customer_id, visit
