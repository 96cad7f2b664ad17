-- Repeats, missing values and odd numbers per transaction batch.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
delivered AS (SELECT load_date, count(*) AS raw_rows FROM raw_transactions GROUP BY load_date)
SELECT load_date, raw_rows, count(*) AS fact_rows,
    count(*) - count(transaction_id) AS null_ids, count(*) - count(customer_id) AS null_customers,
    count(*) - count(product_id) AS null_products, count(*) - count(event_time) AS null_times,
    count(*) - count(quantity * price) AS null_amounts,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products
FROM facts JOIN delivered USING (load_date) GROUP BY load_date, raw_rows
