-- What each product fetched against the listed price in force on the day of sale.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
prices AS (
    SELECT product_id, load_date, max(price) AS list_price FROM raw_catalog WHERE price > 0 GROUP BY ALL
)
SELECT f.product_id, count(*) AS fact_rows, count(*) FILTER (price < list_price) AS discounted_facts,
    sum(quantity * list_price)::DOUBLE AS list_revenue, sum(quantity * price)::DOUBLE AS paid_revenue,
    paid_revenue / list_revenue AS paid_share
FROM facts f ASOF JOIN prices p ON p.product_id = f.product_id AND f.event_time::DATE >= p.load_date
WHERE quantity > 0 AND price >= 0
GROUP BY f.product_id
