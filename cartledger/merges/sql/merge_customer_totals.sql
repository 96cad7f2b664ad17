-- Lifetime totals per customer.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions)
SELECT customer_id, count(transaction_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * price), 0)::DOUBLE AS revenue,
    min(event_time) AS first_event, max(event_time) AS last_event, count(DISTINCT load_date) AS batches
FROM facts GROUP BY customer_id
