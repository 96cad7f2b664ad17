-- Per product, the least-squares line of log quantity on log price.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
lines AS (
    SELECT product_id, count(*) AS fact_rows, regr_slope(ln(quantity), ln(price)) AS slope,
        regr_intercept(ln(quantity), ln(price)) AS height
    FROM facts WHERE product_id IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY product_id HAVING count(*) >= 20 AND count(DISTINCT price) >= 2
)
SELECT product_id, fact_rows, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
    if(abs(height) < 1e-9, 0, height) AS intercept
FROM lines
