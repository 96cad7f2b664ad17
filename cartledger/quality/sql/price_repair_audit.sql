-- Listed prices that the master overrides, and the facts behind the new price.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
priced AS (
    SELECT *, max(price) OVER (PARTITION BY load_date, product_id) AS observed_price
    FROM facts WHERE price > 0
),
listed AS (SELECT DISTINCT load_date, product_id, price AS listed_price FROM raw_catalog WHERE price >= 0)
SELECT load_date, product_id, listed_price, observed_price,
    observed_price::DOUBLE / nullif(listed_price, 0)::DOUBLE AS change_ratio,
    count(*) AS priced_facts, count(*) FILTER (price = observed_price) AS facts_at_price
FROM listed JOIN priced USING (load_date, product_id)
WHERE listed_price <> observed_price GROUP BY ALL
