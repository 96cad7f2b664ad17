-- Each product's daily demand over a calendar that includes its days without sales.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
sold AS (
    SELECT product_id, event_time::DATE AS sale_date, sum(quantity) AS units FROM facts
    WHERE quantity > 0 AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT product_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (
        SELECT product_id, min(sale_date) AS first_day, max(max(sale_date)) OVER () AS last_day
        FROM sold GROUP BY product_id
    )
),
demand AS (
    SELECT product_id, sale_date, coalesce(sold.units, 0) AS daily_units,
        sale_date - max(sale_date) FILTER (sold.units > 0)
            OVER (PARTITION BY product_id ORDER BY sale_date) AS idle
    FROM calendar LEFT JOIN sold USING (product_id, sale_date)
)
SELECT product_id, count(*)::INT AS period_days,
    (count(*) FILTER (daily_units > 0))::INT AS selling_days,
    avg(daily_units) AS mean_units, stddev_pop(daily_units) AS stddev_units,
    max(idle)::INT AS longest_gap, arg_max(idle, sale_date)::INT AS idle_days
FROM demand GROUP BY product_id
