-- A version for each change in a product's winning catalog row.
WITH winners AS (
    SELECT * FROM raw_catalog
    WHERE price >= 0 AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, load_date
        ORDER BY price DESC, product_name NULLS LAST, category NULLS LAST) = 1
),
changes AS (
    SELECT * FROM winners
    QUALIFY (product_name, category, price) IS DISTINCT FROM
        lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY load_date)
)
SELECT product_id, (row_number() OVER versions)::INT AS version_number, product_name, category, price,
    load_date AS valid_from, lead(load_date) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY product_id ORDER BY load_date)
