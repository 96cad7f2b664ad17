-- Unit by unit: the nth one sold costs what the nth one received did.
WITH sales AS (
    SELECT DISTINCT * EXCLUDE (load_date) FROM raw_transactions
    WHERE quantity > 0 AND product_id IS NOT NULL AND event_time IS NOT NULL
),
sold AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time) AS unit
    FROM (SELECT product_id, event_time, price, unnest(range(quantity)) FROM sales)
),
received AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_on, order_id) AS unit
    FROM (
        SELECT product_id, received_on, order_id, unit_cost, unnest(range(least(quantity, needed)))
        FROM purchase_orders
        JOIN (SELECT product_id, count(*) AS needed FROM sold GROUP BY ALL) USING (product_id)
        WHERE quantity > 0 AND received_on IS NOT NULL
    )
)
SELECT product_id, date_trunc('month', event_time)::DATE AS sale_month, count(*) AS units,
    count(*) - count(unit_cost) AS uncosted_units, coalesce(sum(price), 0)::DOUBLE AS revenue,
    coalesce(sum(unit_cost), 0)::DOUBLE AS cost,
    (coalesce(sum(price), 0) - coalesce(sum(unit_cost), 0))::DOUBLE AS margin
FROM sold LEFT JOIN received USING (product_id, unit) GROUP BY ALL
