-- How many days each batch's facts took to arrive.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
batches AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_date
    FROM facts GROUP BY load_date
),
lags AS (
    SELECT load_date, event_time::DATE < previous_date AS is_late,
        (load_date - event_time::DATE)::INT AS lag_days
    FROM facts JOIN batches USING (load_date) WHERE event_time IS NOT NULL
)
SELECT load_date, count(*) AS timed_facts, count(*) FILTER (is_late) AS late_facts,
    count(*) FILTER (lag_days < 0) AS future_facts,
    list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag,
    list(lag_days ORDER BY lag_days)[(99 * count(*) + 99) // 100] AS p99_lag, max(lag_days) AS max_lag
FROM lags GROUP BY load_date
