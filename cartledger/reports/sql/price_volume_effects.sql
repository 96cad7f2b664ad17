-- Each month's change in revenue, split into price, volume, gained and lost products.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
monthly AS (
    SELECT product_id, date_trunc('month', event_time)::DATE AS sale_month,
        sum(quantity) AS q, sum(quantity * price) AS r, r::DOUBLE / q AS p
    FROM facts
    WHERE quantity > 0 AND price > 0 AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
),
earlier AS (SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM monthly),
effects AS (
    SELECT sale_month, sum(n.r) - sum(o.r) AS revenue_change,
        sum((n.p - o.p) * n.q) AS price_effect, sum((n.q - o.q) * o.p) AS volume_effect,
        sum(n.r) FILTER (o.r IS NULL) AS gained_revenue, sum(o.r) FILTER (n.r IS NULL) AS lost_revenue
    FROM monthly n FULL JOIN earlier o USING (product_id, sale_month)
    GROUP BY sale_month HAVING revenue_change IS NOT NULL
)
SELECT sale_month,
    if(abs(revenue_change) >= 0.000001, revenue_change::DOUBLE, 0) AS revenue_change,
    if(abs(price_effect) >= 0.000001, price_effect::DOUBLE, 0) AS price_effect,
    if(abs(volume_effect) >= 0.000001, volume_effect::DOUBLE, 0) AS volume_effect,
    if(abs(gained_revenue) >= 0.000001, gained_revenue::DOUBLE, 0) AS gained_revenue,
    if(abs(lost_revenue) >= 0.000001, lost_revenue::DOUBLE, 0) AS lost_revenue
FROM effects
