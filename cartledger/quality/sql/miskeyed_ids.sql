-- Ids that differ from a commoner one only in case and spaces.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
uses AS (
    SELECT 'product' AS id_kind, product_id AS id_value, quantity * price AS amount FROM facts
    UNION ALL SELECT 'customer', customer_id, quantity * price FROM facts
),
ids AS (
    SELECT id_kind, id_value, count(*) AS fact_rows, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    trim(regexp_replace(
        translate(id_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
    ), ' ') AS plain
    FROM uses WHERE id_value IS NOT NULL GROUP BY id_kind, id_value
)
SELECT id_kind, id_value,
    first_value(id_value) OVER (PARTITION BY id_kind, plain ORDER BY fact_rows DESC, id_value) AS usual_id,
    fact_rows, revenue
FROM ids QUALIFY id_value <> usual_id
