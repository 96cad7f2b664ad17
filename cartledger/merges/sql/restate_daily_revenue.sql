-- Revenue by day of sale, with a revision for each batch that adds to the day.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
additions AS (
    SELECT event_time::DATE AS sale_date, load_date, count(*) AS added_facts,
        coalesce(sum(quantity * price), 0) AS added
    FROM facts WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT sale_date, load_date, (row_number() OVER revisions)::INT AS revision, added_facts,
    added::DOUBLE AS added_revenue, (sum(added) OVER revisions)::DOUBLE AS total_revenue,
    load_date = max(load_date) OVER (PARTITION BY sale_date) AS is_current
FROM additions WINDOW revisions AS (PARTITION BY sale_date ORDER BY load_date)
