-- Master rows with missing names and categories taken from the last batch that has one.
WITH listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
filled AS (
    SELECT *,
        coalesce(product_name, (
            SELECT c.product_name FROM raw_catalog c
            WHERE c.product_id = l.product_id AND c.load_date <= l.load_date
                AND c.product_name IS NOT NULL
            ORDER BY c.load_date DESC, c.product_name LIMIT 1
        )) AS full_name,
        coalesce(category, (
            SELECT c.category FROM raw_catalog c
            WHERE c.product_id = l.product_id AND c.load_date <= l.load_date
                AND c.category IS NOT NULL
            ORDER BY c.load_date DESC, c.category LIMIT 1
        )) AS full_category
    FROM listings l
)
SELECT product_id, full_name AS product_name, full_category AS category, price, load_date,
    full_name IS DISTINCT FROM f.product_name AS name_filled,
    full_category IS DISTINCT FROM f.category AS category_filled
FROM filled f
