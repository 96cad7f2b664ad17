-- The products that each catalog snapshot adds, removes or changes.
WITH listings AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
batches AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_date
    FROM raw_catalog GROUP BY load_date
),
products AS (
    SELECT load_date, product_id, list_sort(list((product_name, category, price))) AS listing,
        max(price) AS price
    FROM listings WHERE product_id IS NOT NULL GROUP BY load_date, product_id
),
earlier AS (
    SELECT p.* REPLACE (b.load_date AS load_date)
    FROM products p JOIN batches b ON b.previous_date = p.load_date
)
SELECT load_date, product_id, previous_date,
    CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.price AS old_price, n.price AS new_price
FROM products n FULL JOIN earlier o USING (load_date, product_id) JOIN batches USING (load_date)
WHERE previous_date IS NOT NULL AND n.listing IS DISTINCT FROM o.listing
