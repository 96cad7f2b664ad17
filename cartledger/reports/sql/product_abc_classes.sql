-- Products ranked by revenue and classed by the share that ranks above them.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
earners AS (
    SELECT product_id, sum(quantity * price) AS earned FROM facts
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER places AS place, sum(earned) OVER places AS running,
        sum(earned) OVER () AS everything
    FROM earners WINDOW places AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, place, earned::DOUBLE AS revenue,
    running::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE WHEN running - earned < 0.80 * everything THEN 'A'
        WHEN running - earned < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
