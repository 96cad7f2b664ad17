-- Where the rows of each catalog batch end up.
WITH listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
delivered AS (
    SELECT load_date, count(*) AS raw_rows, count(*) - count(price) AS null_price_rows,
        count(*) FILTER (price < 0) AS negative_price_rows, count(*) FILTER (price >= 0) AS valid_rows,
        count(DISTINCT product_id) AS products
    FROM raw_catalog GROUP BY load_date
),
kept AS (SELECT *, count(*) OVER (PARTITION BY load_date, product_id) AS rivals FROM listings)
SELECT load_date, raw_rows, null_price_rows, negative_price_rows,
    valid_rows - count(price) AS repeated_rows, count(price) AS master_rows,
    count(*) FILTER (price = 0) AS zero_price_rows, count(price) - count(product_name) AS unnamed_rows,
    products - count(DISTINCT product_id) AS lost_products,
    count(DISTINCT product_id) FILTER (rivals > 1) AS doubled_products
FROM delivered LEFT JOIN kept USING (load_date)
GROUP BY load_date, raw_rows, null_price_rows, negative_price_rows, valid_rows, products
