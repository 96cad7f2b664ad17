-- Whether each raw batch's job ran once and in the right order.
WITH runs AS (SELECT *, run_time::DATE AS load_date FROM job_runs WHERE outcome = 'success'),
batches AS (
    SELECT 'curate_transactions' AS job_name, load_date, count(*) AS raw_rows
    FROM raw_transactions GROUP BY load_date
    UNION ALL
    SELECT 'build_product_master', load_date, count(*) FROM raw_catalog GROUP BY load_date
),
counted AS (
    SELECT job_name, load_date, raw_rows, count(run_id) AS runs, min(run_time) AS started
    FROM batches LEFT JOIN runs USING (job_name, load_date) GROUP BY ALL
)
SELECT job_name, load_date, raw_rows, c.runs,
    CASE WHEN c.runs = 0 THEN 'missed'
        WHEN c.runs > 1 THEN 'repeated'
        WHEN job_name = 'build_product_master'
            AND load_date IN (SELECT load_date FROM raw_transactions)
            AND NOT EXISTS (
                FROM runs r
                WHERE r.job_name = 'curate_transactions' AND r.load_date = c.load_date
                    AND r.run_time < c.started
            ) THEN 'too_early'
        ELSE 'ok' END AS status
FROM counted c
