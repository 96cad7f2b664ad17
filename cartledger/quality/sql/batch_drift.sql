-- A two-proportion test of each batch against all earlier ones, for each kind of oddity.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
traits AS (
    SELECT load_date,
        unnest(['null_ids', 'null_customers', 'null_products', 'null_times', 'null_amounts',
            'negative_quantities', 'nonpositive_prices']) AS oddity,
        unnest([transaction_id IS NULL, customer_id IS NULL, product_id IS NULL, event_time IS NULL,
            quantity IS NULL OR price IS NULL, quantity < 0, price <= 0]) AS is_odd
    FROM facts
),
counts AS (SELECT load_date, oddity, count(*) AS n, count(*) FILTER (is_odd) AS k FROM traits GROUP BY ALL),
compared AS (
    SELECT a.load_date, a.oddity, a.n, a.k, sum(b.n) AS earlier_n, sum(b.k) AS earlier_k,
        (a.k + earlier_k) / (a.n + earlier_n) AS p
    FROM counts a LEFT JOIN counts b ON b.oddity = a.oddity AND b.load_date < a.load_date
    GROUP BY a.load_date, a.oddity, a.n, a.k
)
SELECT load_date, oddity, k / n AS share, earlier_k / earlier_n AS earlier_share,
    (share - earlier_share) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / earlier_n)), 0) AS deviation,
    coalesce(abs(deviation) > 4, false) AS drifted
FROM compared
