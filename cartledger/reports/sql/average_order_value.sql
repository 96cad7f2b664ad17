-- Each customer's revenue per fact that has a transaction id.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions)
SELECT customer_id,
    coalesce(sum(quantity * price), 0)::DOUBLE / nullif(count(transaction_id), 0) AS average_order
FROM facts GROUP BY customer_id
