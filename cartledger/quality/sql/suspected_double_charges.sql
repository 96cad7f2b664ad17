-- Sales that repeat the one before within a minute, under another id.
WITH charges AS (
    SELECT DISTINCT * EXCLUDE (load_date) FROM raw_transactions
    WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND price > 0
)
SELECT *, lag(transaction_id) OVER alike AS previous_id, lag(event_time) OVER alike AS previous_time
FROM charges
WINDOW alike AS (PARTITION BY customer_id, product_id, quantity, price ORDER BY event_time, transaction_id)
QUALIFY previous_id <> transaction_id AND event_time <= previous_time + INTERVAL 60 SECOND
