-- A week's expected demand per product, plus the safety stock for a service level of 95%.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
medians AS (
    SELECT product_id, list_sort(list_append(list(quantity), 1))[count(*) // 2 + 1] AS usual
    FROM facts WHERE quantity > 0 GROUP BY product_id
),
demand AS (
    SELECT product_id, event_time::DATE AS day,
        sum(if(quantity > 20 * usual, usual, quantity)) AS units
    FROM facts JOIN medians USING (product_id)
    WHERE quantity > 0 AND event_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT product_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM demand), INTERVAL 1 DAY))::DATE AS day
    FROM demand GROUP BY product_id
)
SELECT product_id, 7 * avg(coalesce(units, 0)) AS lead_time_demand,
    1.6448536269514722 * sqrt(7) * stddev_pop(coalesce(units, 0)) AS safety_stock,
    lead_time_demand + safety_stock AS reorder_point
FROM calendar LEFT JOIN demand USING (product_id, day) GROUP BY product_id
