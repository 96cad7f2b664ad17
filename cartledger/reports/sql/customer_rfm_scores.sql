-- Each customer's quintile on recency, frequency and spend.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
customers AS (
    SELECT customer_id,
        ((SELECT max(load_date) FROM raw_transactions) - max(event_time)::DATE)::INT AS recency_days,
        count(DISTINCT event_time) AS frequency, coalesce(sum(quantity * price), 0) AS spent,
        count(*) OVER () AS n
    FROM purchases GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS spend_score
FROM customers
