-- Buyers and revenue by month of first purchase and months since.
WITH purchases AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE quantity > 0 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
members AS (
    SELECT customer_id, date_trunc('month', min(event_time))::DATE AS cohort_month
    FROM purchases GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, event_time::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention,
    coalesce(sum(quantity * price), 0)::DOUBLE AS revenue
FROM purchases JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
