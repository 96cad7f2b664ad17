-- Control totals of both curated tables after every successful run has appended its batch.
WITH runs AS (
    SELECT job_name, run_time::DATE AS load_date, row_number() OVER (ORDER BY run_time, run_id) AS turn
    FROM job_runs WHERE outcome = 'success'
),
facts AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_transactions) JOIN runs USING (load_date)
    WHERE job_name = 'curate_transactions'
),
listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
master AS (
    SELECT l.load_date,
        coalesce((
            SELECT max(f.price) FROM facts f
            WHERE f.product_id = l.product_id AND f.load_date = l.load_date AND f.price > 0
                AND f.turn < r.turn
        ), l.price) AS price
    FROM listings l JOIN runs r ON r.load_date = l.load_date
    WHERE r.job_name = 'build_product_master'
)
SELECT load_date, coalesce(fact_rows, 0) AS fact_rows, coalesce(revenue, 0)::DOUBLE AS revenue,
    coalesce(master_rows, 0) AS master_rows, coalesce(price_total, 0)::DOUBLE AS price_total
FROM (SELECT load_date, count(*) AS fact_rows, sum(quantity * price) AS revenue FROM facts GROUP BY 1)
FULL JOIN (SELECT load_date, count(*) AS master_rows, sum(price) AS price_total FROM master GROUP BY 1)
    USING (load_date)
