-- Spells between two sales of a product whose chance is below one in a thousand.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
demand AS (
    SELECT product_id, event_time::DATE AS day, sum(quantity) AS units FROM facts
    WHERE quantity > 0 AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
products AS (
    SELECT product_id, max(day) - min(day) + 1 AS days, count(*) AS selling, sum(units) AS units
    FROM demand GROUP BY product_id
),
spells AS (
    SELECT a.product_id, a.day + 1 AS first_day, (min(b.day) - a.day - 1)::INT AS idle_days
    FROM demand a JOIN demand b ON b.product_id = a.product_id AND b.day > a.day
    GROUP BY a.product_id, a.day
)
SELECT product_id, first_day, idle_days, pow((days - selling) / days, idle_days) AS chance,
    units * idle_days / (days - idle_days) AS missed_units
FROM spells JOIN products USING (product_id) WHERE chance < 0.001
