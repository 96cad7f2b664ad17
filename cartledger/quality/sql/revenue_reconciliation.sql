-- The steps from each batch's delivered revenue to its reported revenue.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
delivered AS (SELECT load_date, coalesce(sum(quantity * price), 0) AS gross FROM raw_transactions GROUP BY 1),
counted AS (
    SELECT load_date, coalesce(quantity * price, 0) AS amount,
        (SELECT count(*) FROM listings l WHERE l.product_id = f.product_id) AS m
    FROM facts f
)
SELECT load_date, gross::DOUBLE AS raw_revenue, (gross - sum(amount))::DOUBLE AS repeated_revenue,
    sum(amount)::DOUBLE AS fact_revenue, sum(if(m = 0, amount, 0))::DOUBLE AS unknown_revenue,
    sum(amount * greatest(m - 1, 0))::DOUBLE AS multiplied_revenue,
    sum(amount * m)::DOUBLE AS reported_revenue
FROM counted JOIN delivered USING (load_date) GROUP BY load_date, gross
