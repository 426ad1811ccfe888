-- Daily portfolio MRR and ARR over active non-web apps for the seven days ending 2024-07-01.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-06-25', DATE '2024-07-02', INTERVAL 1 DAY) t(d)
),
active AS (
    SELECT app_id FROM apps WHERE platform <> 'web' AND archived_at IS NULL
),
latest AS (
    SELECT app_id, day, coalesce(mrr, 0) AS mrr,
           row_number() OVER (PARTITION BY app_id, day ORDER BY computed_at DESC) AS rn
    FROM app_mrr
    WHERE computed_at <= TIMESTAMPTZ '2024-07-01 12:00:00+00' AND app_id IN (SELECT app_id FROM active)
),
per_day AS (
    SELECT day, sum(mrr) AS mrr, count(*) AS apps FROM latest WHERE rn = 1 GROUP BY day
)
SELECT d.day, CAST(coalesce(p.mrr, 0) AS DECIMAL(18, 6)) AS mrr,
       CAST(12 * coalesce(p.mrr, 0) AS DECIMAL(18, 6)) AS arr, coalesce(p.apps, 0) AS apps
FROM days d LEFT JOIN per_day p USING (day)
